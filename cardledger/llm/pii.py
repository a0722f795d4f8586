"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value is permuted within its own format by a keyed Feistel network: a card
number becomes another valid card number of the same length and grouping, a date another date. The
permutation is one-to-one, so equal values stay equal across documents and
different values stay different. Everything is built from SQL functions.

A Feistel round adds a keyed hash of one half of the value to the other half and
swaps them; it can be undone whatever the hash is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is searched for, in order of precedence where two overlap.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "date": r"(?<![0-9/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|[/.-][0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
}
# A row of numbers long enough for a card number; its last digits belong to no word, fraction or e-mail address.
_NUMBER = r"[0-9]++(?![A-Za-z]|/[0-9]|[A-Za-z0-9._%+-]{0,64}@)"
NUMBER_ROW = rf"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){{12}}){_NUMBER}(?:[ -]{_NUMBER})*+"
# A card number is written in so many numbers at most: 13 to 19 digits in groups of three or more.
MOST_NUMBERS = 6
# Noncharacters that enclose a card number found in such a row.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
# The first format that a date fits is its own.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy")
DIGITS = "0123456789"
HEX = "0123456789abcdef"
ALPHANUMERIC = "0123456789abcdefghijklmnopqrstuvwxyz"


def permute(value: Column, alphabet: str, key: Column) -> Column:
    """Another string of the same length over ``alphabet``, one-to-one; two to 64 characters.

    Halves are added character by character, so any length works. Shorter strings
    have nothing to hash and are shifted by the key.
    """
    radix = len(alphabet)

    def add(text: Column, salt: Column) -> Column:
        stream = F.sha2(salt, 512)
        moved = F.transform(
            F.split(text, ""),
            lambda c, i: F.substring(
                F.lit(alphabet),
                (F.pmod(F.instr(F.lit(alphabet), c) - 1 + F.conv(F.substring(stream, 4 * i + 1, F.lit(4)), 16, 10).cast("int"), F.lit(radix)) + 1).cast("int"),
                F.lit(1),
            ),
        )
        return F.when(text == "", text).otherwise(F.array_join(moved, ""))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, r: F.struct(s["b"].alias("a"), add(s["a"], F.concat_ws("|", key, r, s["b"])).alias("b")),
        lambda s: F.concat(s["a"], s["b"]),
    )


def _refill(value: Column, kept: str, new: Column) -> Column:
    """``value`` with the characters outside ``kept`` in place and ``new`` poured into the rest."""
    slots = F.split(value, "")
    return F.array_join(
        F.transform(
            slots,
            lambda c, i: F.when(
                c.rlike(f"[{kept}]"),
                F.substring(new, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), f"[^{kept}]", "")), F.lit(1)),
            ).otherwise(c),
        ),
        "",
    )


def luhn_sum(digits: Column) -> Column:
    """Sum of the check-digit rule; a valid number's is a multiple of ten."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda c, i: c.cast("int") * (i % 2 + 1) - F.when((i % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0),
        ),
        F.lit(0),
        lambda total, x: total + x.cast("int"),
    )


def _card(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute(F.substring(digits, F.lit(1), F.length(digits) - 1), DIGITS, key)
    # Hashing happens once: the permuted body is bound by the lambda.
    renewed = F.transform(
        F.array(body),
        lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")),
    )[0]
    return F.when(luhn_sum(digits) % 10 == 0, _bound(renewed, lambda new: _refill(value, "0-9", new))).otherwise(value)


def _stretches(row: Column) -> Column:
    """A row of numbers cut wherever no valid card number goes on, so that long rows cost no more than short ones.

    Every number is looked at once, with the few after it that a card number could have. Separators stay with the number behind them.
    """

    def last_number(numbers: Column, i: Column) -> Column:
        """The last number of the longest card number that begins with number ``i``, or ``i``."""
        digits = lambda n: F.regexp_replace(F.array_join(F.slice(numbers, i + 1, n + 1), ""), "[^0-9]", "")
        counts = F.sequence(F.lit(0), F.lit(MOST_NUMBERS - 1))
        return F.array_max(F.transform(counts, lambda n: _bound(digits(n), lambda d: F.when(_is_card(d), i + n).otherwise(i))))

    def cut(both: Column) -> Column:
        def ended(part: Column, i: Column) -> Column:
            first = F.greatest(i - MOST_NUMBERS + 2, F.lit(0))
            over = F.array_max(F.slice(both["last"], first + 1, i - first + 1)) <= i
            return F.when(over, F.concat(part, F.lit(OPEN))).otherwise(part)

        return F.split(F.array_join(F.transform(both["numbers"], ended), ""), OPEN)

    numbers = F.regexp_extract_all(row, F.lit("[ -]?[0-9]++"), F.lit(0))
    known = _bound(numbers, lambda ns: F.struct(ns.alias("numbers"), F.transform(ns, lambda _, i: last_number(ns, i)).alias("last")))
    return _bound(known, cut)


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)


def _enclose_cards(row: Column) -> Column:
    """A row of numbers with ``OPEN`` and ``CLOSE`` around each valid card number in it.

    A card number is one number, or several of three digits or more with one kind of separator.
    Longer ones come first, and those that no hyphen ties to the number before.
    """
    return F.array_join(F.transform(_stretches(row), _enclose_in_stretch), "")


def _enclose_in_stretch(row: Column) -> Column:
    forms = [r"(?<![0-9])([0-9]{13,19})(?![0-9])"]
    for before in ("[0-9-]", "[0-9]"):
        for more in (4, 3, 2, 1, 0):
            forms.append(rf"(?<!{before})(?=([0-9]{{3,12}}([ -])[0-9]{{3,12}}(?:\2[0-9]{{3,12}}){{{more}}})(?![0-9]))")
    written = F.concat(*(F.regexp_extract_all(row, F.lit(form), F.lit(1)) for form in forms))
    valid = F.filter(F.array_distinct(written), lambda c: _bound(F.regexp_replace(c, "[^0-9]", ""), _is_card))
    free = f"(?![0-9]|[0-9 -]*{CLOSE})"
    return F.aggregate(
        valid,
        row,
        lambda text, c: F.regexp_replace(text, F.concat(F.lit("(?<![0-9])"), c, F.lit(free)), F.lit(f"{OPEN}$0{CLOSE}")),
    )


def _bound(column: Column, use: Callable[[Column], Column]) -> Column:
    """``use(column)`` with ``column`` computed once."""
    return F.transform(F.array(column), use)[0]


def _numbered(value: Column, key: Column, skip: str) -> Column:
    """Permutes the digits after the part that matches ``skip``."""
    head = F.regexp_extract(value, skip, 0)
    rest = F.substring(value, F.length(head) + 1, F.length(value))
    new = permute(F.regexp_replace(rest, "[^0-9]", ""), DIGITS, key)
    return F.concat(head, _bound(new, lambda n: _refill(rest, "0-9", n)))


def _address(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    packed = F.array_join(F.transform(octets, lambda o: F.lpad(F.lower(F.hex(o)), 2, "0")), "")
    renewed = _bound(
        permute(packed, HEX, key),
        lambda h: F.concat_ws(".", *(F.conv(F.substring(h, 2 * i + 1, 2), 16, 10) for i in range(4))),
    )
    return F.when(F.forall(octets, lambda o: o <= 255), renewed).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Another day of the 400-year calendar cycle 1800-2199, whose 146,097 days are 189 x 773."""
    first = F.lit("1800-01-01").cast("date")

    def mix(number: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            F.struct((number % 189).cast("int").alias("a"), F.floor(number / 189).cast("int").alias("b")),
            lambda s, r: F.when(
                r % 2 == 1, F.struct(_shift(s["a"], 189, key, r, s["b"]).alias("a"), s["b"].alias("b"))
            ).otherwise(F.struct(s["a"].alias("a"), _shift(s["b"], 773, key, r, s["a"]).alias("b"))),
            lambda s: s["a"] + 189 * s["b"],
        )

    def mix_late(number: Column) -> Column:
        """Mixes until the day is after the 12th, so that the result cannot be read day first either."""
        late = lambda n: F.dayofmonth(F.date_add(first, n)) > 12
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), number, lambda n, i: F.when((i > 1) & late(n), n).otherwise(mix(n)))

    out = value
    for form in reversed(DATE_FORMATS):
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        number = F.datediff(day, first)
        mixed = mix_late(number) if form == "MM/dd/yyyy" else mix(number)
        shape = form.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}").replace(".", r"\.")
        valid = value.rlike(f"^{shape}$") & number.between(0, 146_096)
        out = F.when(valid, F.date_format(F.date_add(first, mixed), form)).otherwise(out)
    return out


def _shift(part: Column, size: int, key: Column, r: Column, other: Column) -> Column:
    salt = F.conv(F.substring(F.sha2(F.concat_ws("|", key, r, other), 256), 1, 12), 16, 10).cast("long")
    return F.pmod(part + salt, F.lit(size)).cast("int")


def _email(value: Column, key: Column) -> Column:
    local = F.lower(F.substring_index(value, "@", 1))
    new = permute(F.regexp_replace(local, "[^0-9a-z]", ""), ALPHANUMERIC, key)
    return F.concat(_bound(new, lambda n: _refill(local, "0-9a-z", n)), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: Column) -> Column:
    new = permute(F.lower(value), HEX, key)
    return F.when(value.rlike("[a-f]"), new).otherwise(F.upper(new))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its format's check is returned as it is."""
    kinds: dict[str, Callable[[Column, Column], Column]] = {
        "email": _email,
        "secret": _secret,
        "address": _address,
        "date": _date,
        "phone": lambda v, k: _numbered(v, k, r"^(?:\+[0-9]{1,3}(?=[ .(-]))?"),
        "social": lambda v, k: _numbered(v, k, "^"),
        "card": _card,
    }
    out = value
    for kind in reversed(PATTERNS):
        # Look-arounds that reach past the value hold trivially at its ends.
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kinds[kind](value, F.lit(f"{key}|{kind}"))).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by their pseudonyms.

    Replaced are card numbers that pass the check-digit rule, also between other numbers, telephone numbers written as
    groups of 3, 3 and 4 digits with or without a country code (other forms stay), social security numbers, dates that exist, internet addresses, the local part of e-mail
    addresses (read in lower case) and hexadecimal secrets of 32 digits or more.
    The rest of the text stays as it is, and so do all other columns and rows. Null
    texts stay null. ``key`` selects the permutation; keep it secret and reuse it to keep values linked. An empty key is an error.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    anything = "|".join(f"(?:{p})" for p in (f"{OPEN}[0-9 -]+{CLOSE}", *PATTERNS.values()))
    text = _bound(
        _replace(docs["text"], NUMBER_ROW, _enclose_cards),
        lambda t: _replace(t, anything, lambda v: pseudonym(F.translate(v, OPEN + CLOSE, ""), key)),
    )
    return docs.select(*(docs[name] if name != "text" else text.alias("text") for name in docs.columns))


def _replace(text: Column, pattern: str, use: Callable[[Column], Column]) -> Column:
    """``text`` with ``use`` applied to everything that matches ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    renewed = _bound(
        F.struct(found.alias("found"), between.alias("between")),
        lambda s: F.array_join(
            F.zip_with(
                s["between"],
                F.transform(s["found"], use),
                lambda plain, new: F.concat(plain, F.coalesce(new, F.lit(""))),
            ),
            "",
        ),
    )
    return F.when(text.rlike(pattern), renewed).otherwise(text)
