"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw inputs.
HISTORY_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("text", T.StringType(), True),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("length", T.LongType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
    ]
)

# The action table: one row per action or payout.  ``path, hand_idx, line_no,
# sub`` identify a row; the other seventeen columns are the table's content.
ACTION_KEY = ["path", "hand_idx", "line_no", "sub"]

ACTIONS = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("hand_idx", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("sub", T.IntegerType(), True),
        T.StructField("hand_id", T.StringType(), True),
        T.StructField("stakes_sb", T.StringType(), True),
        T.StructField("stakes_bb", T.StringType(), True),
        T.StructField("date_time", T.StringType(), True),
        T.StructField("table", T.StringType(), True),
        T.StructField("button_seat", T.StringType(), True),
        T.StructField("seat", T.StringType(), True),
        T.StructField("player", T.StringType(), True),
        T.StructField("chips_inicial", T.DoubleType(), True),
        T.StructField("chips", T.DoubleType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("pot", T.DoubleType(), True),
        T.StructField("sequential_number", T.LongType(), True),
        T.StructField("hand", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("winner", T.StringType(), True),
        T.StructField("chips_won", T.DoubleType(), True),
    ]
)

ACTION_COLUMNS = [f.name for f in ACTIONS.fields]

HAND_REJECTS = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("hand_idx", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("first_line", T.StringType(), True),
        T.StructField("hand_text", T.StringType(), True),
    ]
)

STAGES_REACHED = T.StructType(
    [
        T.StructField("player", T.StringType(), True),
        T.StructField("max_stage", T.StringType(), True),
        T.StructField("seat", T.StringType(), True),
        T.StructField("stage_reached", T.LongType(), True),
        T.StructField("hands_won", T.LongType(), True),
        T.StructField("hands_lost", T.LongType(), True),
        T.StructField("hands_null", T.LongType(), True),
        T.StructField("hands_folds", T.LongType(), True),
        T.StructField("n_checks", T.LongType(), True),
        T.StructField("n_calls", T.LongType(), True),
        T.StructField("n_bets", T.LongType(), True),
        T.StructField("n_raises", T.LongType(), True),
    ]
)

BY_STAGE = T.StructType(
    [
        T.StructField("player", T.StringType(), True),
        T.StructField("seat", T.StringType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("n_hands", T.LongType(), True),
        T.StructField("n_folds", T.LongType(), True),
        T.StructField("n_checks", T.LongType(), True),
        T.StructField("n_calls", T.LongType(), True),
        T.StructField("n_bets", T.LongType(), True),
        T.StructField("n_raises", T.LongType(), True),
        T.StructField("n_checks_won", T.LongType(), True),
        T.StructField("n_calls_won", T.LongType(), True),
        T.StructField("n_bets_won", T.LongType(), True),
        T.StructField("n_raises_won", T.LongType(), True),
        T.StructField("raises_per_hand", T.DoubleType(), True),
        T.StructField("per_raises_won", T.DoubleType(), True),
    ]
)

# Model replies describing screenshots, and the table state parsed from them.
REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType(), True),
        T.StructField("shot_id", T.LongType(), True),
        T.StructField("reply", T.StringType(), True),
    ]
)

TABLE_STATE = T.StructType(
    [
        T.StructField("reply_id", T.LongType(), True),
        T.StructField("shot_id", T.LongType(), True),
        T.StructField("player", T.StringType(), True),
        T.StructField("stage", T.StringType(), True),
        T.StructField("seat", T.StringType(), True),
    ]
)

# Recorded detections.
DETECTIONS = T.StructType(
    [
        T.StructField("stream_id", T.LongType(), True),
        T.StructField("frame_no", T.LongType(), True),
        T.StructField("box_idx", T.IntegerType(), True),
        T.StructField("cls", T.IntegerType(), True),
        T.StructField("conf", T.DoubleType(), True),
        T.StructField("x1", T.DoubleType(), True),
        T.StructField("y1", T.DoubleType(), True),
        T.StructField("x2", T.DoubleType(), True),
        T.StructField("y2", T.DoubleType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
)

# The stored input tables, by name, so every read declares its schema.
TABLES = {
    "hand_files": T.StructType(
        [
            T.StructField("path", T.StringType(), True),
            T.StructField("text", T.StringType(), True),
            T.StructField("length", T.LongType(), True),
            T.StructField("modification_time", T.TimestampType(), True),
        ]
    ),
    "file_manifest": LISTING,
    "screenshots": T.StructType(
        [
            T.StructField("shot_id", T.LongType(), True),
            T.StructField("path", T.StringType(), True),
            T.StructField("content", T.BinaryType(), True),
            T.StructField("captured_at", T.TimestampType(), True),
            T.StructField("hero", T.StringType(), True),
            T.StructField("facing_play", T.StringType(), True),
        ]
    ),
    "table_replies": T.StructType(
        [
            T.StructField("reply_id", T.LongType(), True),
            T.StructField("shot_id", T.LongType(), True),
            T.StructField("reply", T.StringType(), True),
            T.StructField("model", T.StringType(), True),
            T.StructField("replied_at", T.TimestampType(), True),
        ]
    ),
    "frames": T.StructType(
        [
            T.StructField("stream_id", T.LongType(), True),
            T.StructField("frame_no", T.LongType(), True),
            T.StructField("captured_at", T.TimestampType(), True),
            T.StructField("width", T.IntegerType(), True),
            T.StructField("height", T.IntegerType(), True),
        ]
    ),
    "detections": DETECTIONS,
    "prompt_templates": T.StructType(
        [
            T.StructField("template_id", T.IntegerType(), True),
            T.StructField("name", T.StringType(), True),
            T.StructField("body", T.StringType(), True),
        ]
    ),
    "detector_classes": T.StructType(
        [
            T.StructField("cls", T.IntegerType(), True),
            T.StructField("label", T.StringType(), True),
        ]
    ),
}
