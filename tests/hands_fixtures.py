"""Hand histories made up for the tests (invented names and cards)."""

GOLDEN = """PokerStars Hand #00000000777: Hold'em No Limit ($0.05/$0.10) - 2024/03/09 21:15:40
Table 'Juniper' 6-max Seat #5 is the button
Seat 1: oda ($7.35 in chips)
Seat 2: pim ($12 in chips)
Seat 5: rex ($10.40 in chips)
Seat 6: sol ($9.10 in chips)
sol: posts small blind $0.05
oda: posts big blind $0.10
*** HOLE CARDS ***
pim: raises $0.20 to $0.30
rex: calls $0.30
sol: folds
oda: folds
*** FLOP *** [9c 5d 2s]
pim: bets $0.40
rex: raises $0.80 to $1.20
pim: calls $0.80
*** TURN *** [9c 5d 2s] [Th]
pim: checks
rex: bets $1.50
pim: folds
Uncalled bet ($1.50) returned to rex
*** SHOWDOWN ***
rex collected $3.05 from pot
*** SUMMARY ***
Total pot $3.15 | Rake $0.10
Seat 5: rex (button) collected ($3.05)"""

GOLDEN_ROWS = [
    ("preflop", 1, "sol", "SB", "posts small blind $0.05", 9.05, 0.05, None, None),
    ("preflop", 2, "oda", "BB", "posts big blind $0.10", 7.25, 0.15, None, None),
    ("preflop", 3, "pim", "UTG", "raises $0.20 to $0.30", 11.80, 0.35, None, None),
    ("preflop", 4, "rex", "BTN", "calls $0.30", 10.10, 0.65, None, None),
    ("preflop", 5, "sol", "SB", "folds", 9.05, 0.65, None, None),
    ("preflop", 6, "oda", "BB", "folds", 7.25, 0.65, None, None),
    ("flop", 1, "pim", "UTG", "bets $0.40", 11.40, 0.40, None, None),
    ("flop", 2, "rex", "BTN", "raises $0.80 to $1.20", 9.30, 1.20, None, None),
    ("flop", 3, "pim", "UTG", "calls $0.80", 10.60, 2.00, None, None),
    ("turn", 1, "pim", "UTG", "checks", 10.60, 2.00, None, None),
    ("turn", 2, "rex", "BTN", "bets $1.50", 7.80, 3.50, None, None),
    ("turn", 3, "pim", "UTG", "folds", 10.60, 3.50, None, None),
    ("showdown", 1, "rex", "BTN", None, 7.80, 3.50, "rex", 3.05),
]

EDGES = """PokerStars Hand #00000000102: Hold'em No Limit ($0.01/$0.02) - 2024/01/05 10:02:00
Table 'Alpha' 6-max Seat #6 is the button
Seat 1: ann ($5 in chips)
Seat 3: x: y ($4.50 in chips)
ann: posts small blind $0.01
*** HOLE CARDS ***
x: y: raises $0.04 to $0.06
ann: calls $0.05
ghost: calls $0.06
*** FLOP *** [2c 7d Qs]
ann: bets $2
x: y: raises $1 to $3.50
*** SHOWDOWN ***
ann: shows [Qh Qd]
ann collected $1 from side pot
ann collected $3.10 from main pot
ghost collected $0.10 from pot
*** SUMMARY ***"""

EDGE_ROWS = [
    ("preflop", 1, "ann", "SB", "posts small blind $0.01", 4.99, 0.01, None, None),
    ("preflop", 2, "x: y", "UTG", "raises $0.04 to $0.06", 4.46, 0.05, None, None),
    ("preflop", 3, "ann", "SB", "calls $0.05", 4.94, 0.10, None, None),
    ("preflop", 4, "ghost", None, "calls $0.06", None, 0.16, None, None),
    ("flop", 1, "ann", "SB", "bets $2", 4.94, 0.00, None, None),
    ("flop", 2, "x: y", "UTG", "raises $1 to $3.50", 0.96, 3.50, None, None),
    ("showdown", 1, "ann", "SB", "shows [Qh Qd]", 4.94, 3.50, None, None),
    ("showdown", 2, "ann", "SB", None, 4.94, 3.50, "ann", 1.00),
    ("showdown", 3, "ann", "SB", None, 4.94, 3.50, "ann", 3.10),
    ("showdown", 4, None, None, None, None, 3.50, "ghost", 0.10),
]


def files(spark, *named_texts):
    return spark.createDataFrame(list(named_texts), "path string, text string")
