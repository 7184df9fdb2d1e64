"""Text formats the parsers recognise, as Java regular expressions.

Every pattern starts with ``(?d)`` (UNIX_LINES) so that ``.`` and ``$`` treat only
LF as a line end, the way the hand-history format is defined.  All searches are
unanchored and take the first match.
"""

# Header of a hand: line 1 carries id, stakes and date text; line 2 the table
# name and the button's seat number.
HAND_ID = r"(?d)PokerStars Hand #(\d+):"
STAKES = r"(?d)\(\$(\d+\.\d+)/\$(\d+\.\d+)\)"
DATE_TIME = r"(?d) - (.+)$"
TABLE = r"(?d)Table '([^']+)'"
BUTTON_SEAT = r"(?d)Seat #(\d+)"

# Body lines: a seat line, an action line ``name: text`` split at the last
# ``: ``, the first dollar amount with a decimal point in an action, and a pot
# collection after the showdown marker.
SEAT_LINE = r"(?d)Seat (\d+): (.+) \(\$(\d+(?:\.\d+)?) in chips\)"
ACTION_LINE = r"(?d)(.+): (.+)"
DECIMAL_AMOUNT = r"(?d)\$(\d+\.\d+)"
COLLECT_LINE = r"(?d)(.+) collected \$(\d+(?:\.\d+)?) (.+)"

# Street markers, as line prefixes, with the stage each one starts.
STREET_MARKERS = [
    ("*** HOLE CARDS ***", "preflop"),
    ("*** FLOP ***", "flop"),
    ("*** TURN ***", "turn"),
    ("*** RIVER ***", "river"),
    ("*** SHOWDOWN ***", "showdown"),
    ("*** SUMMARY ***", "summary"),
]

# Table positions indexed by (seat - button) mod 6; six seats are always assumed.
POSITIONS = ["BTN", "SB", "BB", "UTG", "MP", "HJ"]

# Streets in betting order; their index is the street ordinal.
STREETS = ["preflop", "flop", "turn", "river"]

# The five action kinds counted by the statistics, as (flag, substring).
ACTION_WORDS = [
    ("fold", "folds"),
    ("check", "checks"),
    ("call", "calls"),
    ("bet", "bets"),
    ("raise", "raises"),
]

# Characters stripped from both ends of a file and of each hand block: the
# Unicode white space set (U+FEFF, the byte-order mark, is not in it).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Model replies: the table-state literal follows this marker.
STATE_MARKER = "player_info = "
