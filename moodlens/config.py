"""Defaults used by the reports. Every one of them is also a function argument."""

from __future__ import annotations

# Length of a report window, in hours, closed at both ends.
WINDOW_HOURS = 24

# Tones outside [-TONE_LIMIT, TONE_LIMIT] are dropped (not capped).
TONE_LIMIT = 15.0

# A gauge entry takes part in the gauge's mean only with this many hits.
GAUGE_MIN_ARTICLES = 3

# A company is ranked only with this many hits in the window.
RANKING_MIN_SUPPORT = 2

# A ranking is published only with this many companies, both before and after
# the sign split.
RANKING_QUORUM = 3

# Number of rows in a published ranking.
RANKING_LENGTH = 10

# Outlet names ending with this suffix are home ("TR"); all others are foreign.
HOME_SUFFIX = ".tr"
HOME_SCOPE = "TR"
FOREIGN_SCOPE = "G20"
SCOPES = (HOME_SCOPE, FOREIGN_SCOPE)
DIRECTIONS = ("positive", "negative")

# Declared but optional rules: a minimum of hits before a gauge is shown, the
# share of hits one domain may supply, and the country codes of the country scope.
GAUGE_FLOOR = 30
SOURCE_SHARE_CAP = 0.6
HOME_COUNTRY = "TU"
FOREIGN_COUNTRIES = ("US", "UK", "GM", "FR", "JA", "CH")

# Names of the two rules in the match_rules table.
TOPIC_RULE = "topic"
CONTEXT_RULE = "context"

# Post texts: the ranking text budget and the space kept free for a link.
DIGEST_LIMIT = 280
DIGEST_RESERVE = 80

# Mood bands, from the most negative to the most positive, then "no data".
BAND_NAMES = ("very negative", "negative", "neutral", "positive", "very positive", "no data")
DIAL_LIMIT = 10.0
