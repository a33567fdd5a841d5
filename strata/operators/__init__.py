"""DataFrame -> DataFrame operators.

``quality``  NULL keys, deduplication, parent checks, quarantine, set difference
``silver``   the silver cleaning chain per feed
``sales``    sales lines, order totals and the fact table
``history``  latest versions, upserts and slowly changing history
``graph``    connected components (identity groups)
``objects``  parsing listings of written objects into layer folders
"""
