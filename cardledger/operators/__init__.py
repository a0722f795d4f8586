"""DataFrame -> DataFrame operators over the card tables.

``clean`` types the stored table, ``search`` filters it, ``analytics`` computes
per-variant statistics, history and recent rows, ``ranking`` numbers rows
without moving a group into one task, ``mutate`` validates entries and folds
change logs, ``titles`` parses listing titles and ``pages`` extracts cards from
fetched shop pages. ``broadcast`` holds the size check every hinted broadcast
goes through.
"""
