"""The seven static code dimensions.

Each is a handful of constant rows, so joining them is always a broadcast
with a known size.  Every table ends with the audit columns; the key-0 row is
the no-data sentinel, flagged ``is_missing = 'YES'``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Load time and author stamped on every seed row.
SEED_LOADED_AT = datetime(2025, 5, 19, 6, 42, 13, 306725, tzinfo=timezone.utc)
SEED_AUTHOR = "dbt/seeds"

# Pitch type codes with their Japanese labels, keyed 1..16 in this order.
PITCH_TYPES = [
    ("straight", "ストレート"),
    ("twoseams", "ツーシーム"),
    ("slider", "スライダー"),
    ("cutball", "カットボール"),
    ("curve", "カーブ"),
    ("shoot", "シュート"),
    ("fork", "フォーク"),
    ("sff", "SFF"),
    ("verticalslider", "縦スライダー"),
    ("changeup", "チェンジアップ"),
    ("slowball", "スローボール"),
    ("palm", "パーム"),
    ("knuckle", "ナックル"),
    ("sinker", "シンカー"),
    ("screw", "スクリュー"),
    ("other", "その他"),
]
# Sentinel pitch type: key 0, label, id, code.
PITCH_TYPE_SENTINEL = (0, "情報なし", 0, "nodata")

# Pitch result codes (spelled as the app writes them) with Japanese labels,
# keyed 1..23 in this order.
PITCH_RESULTS = [
    ("foul", "ファール"),
    ("walk", "四球"),
    ("deadBall", "死球"),
    ("intentionalWalk", "申告敬遠"),
    ("infieldOut", "ゴロアウト"),
    ("flightOut", "フライアウト"),
    ("strikeOut", "三振"),
    ("hit", "ヒット"),
    ("double", "二塁打"),
    ("triple", "三塁打"),
    ("homeRun", "本塁打"),
    ("strike", "ストライク"),
    ("ball", "ボール"),
    ("swing", "空振り"),
    ("sacrificeFly", "犠牲フライ"),
    ("fildersChoice", "フィルダースチョイス"),
    ("swingAway", "振り逃げ"),
    ("blowObstruction", "打者妨害"),
    ("doublePlay", "ダブルプレー"),
    ("sacrificeBunt", "犠打"),
    ("swingingStrikeOut", "空振り三振"),
    ("calledStrikeOut", "見逃し三振"),
    ("error", "エラー"),
]
# Sentinel pitch result: key 0, label, id, code.
PITCH_RESULT_SENTINEL = (0, "システムエラー", 24, "SystemError")

# Base states 0..7 (an enumeration, not a bitmask), keyed code + 1.
RUNNER_STATES = ["なし", "一塁", "二塁", "三塁", "一、二塁", "一、三塁", "二、三塁", "満塁"]
# Sentinel runner state: key 0, code 8.
RUNNER_SENTINEL = (0, 8, "NODATA")

# Half-inning labels: Japanese and English, top half first.
HALVES = [("表", "top"), ("裏", "bottom")]
INNINGS = range(1, 19)
OUT_COUNTS = range(0, 4)
STRIKES = range(0, 3)
BALLS = range(0, 4)
PITCH_NUMBERS = range(1, 19)

AUDIT_FIELDS = [
    T.StructField("is_missing", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("updated_by", T.StringType()),
]


def _seed(spark: SparkSession, fields: list[tuple[str, T.DataType]], rows: list[tuple]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in fields] + AUDIT_FIELDS)
    stamped = [
        r + ("YES" if r[0] == 0 else "NO", SEED_LOADED_AT, SEED_AUTHOR, SEED_LOADED_AT, SEED_AUTHOR) for r in rows
    ]
    return spark.createDataFrame(stamped, schema)


I, S = T.IntegerType(), T.StringType()


def dim_inning(spark: SparkSession) -> DataFrame:
    rows = [(0, 0, "NODATA", "NODATA")]
    for n in INNINGS:
        for i, (ja, en) in enumerate(HALVES):
            rows.append((2 * n - 1 + i, n, ja, en))
    return _seed(spark, [("inning_key", I), ("inning", I), ("top_bottom", S), ("top_bottom_english", S)], rows)


def dim_out_counts(spark: SparkSession) -> DataFrame:
    rows = [(0, -1)] + [(o + 1, o) for o in OUT_COUNTS]
    return _seed(spark, [("out_count_key", I), ("out_counts", I)], rows)


def dim_pitching_counts(spark: SparkSession) -> DataFrame:
    rows = [(0, -1, -1)] + [(4 * s + b + 1, s, b) for s in STRIKES for b in BALLS]
    return _seed(spark, [("count_key", I), ("strikes", I), ("balls", I)], rows)


def dim_pitching_numbers(spark: SparkSession) -> DataFrame:
    rows = [(0, 0)] + [(n, n) for n in PITCH_NUMBERS]
    return _seed(spark, [("pitching_number_key", I), ("pitching_number", I)], rows)


def dim_pitching_results(spark: SparkSession) -> DataFrame:
    rows = [PITCH_RESULT_SENTINEL] + [(k, ja, k, en) for k, (en, ja) in enumerate(PITCH_RESULTS, start=1)]
    fields = [("pitching_result_key", I), ("pitching_result_name", S), ("pitching_result_id", I), ("result_english_name", S)]
    return _seed(spark, fields, rows)


def dim_pitching_types(spark: SparkSession) -> DataFrame:
    rows = [PITCH_TYPE_SENTINEL] + [(k, ja, k, en) for k, (en, ja) in enumerate(PITCH_TYPES, start=1)]
    fields = [("pitching_type_key", I), ("pitching_type_name", S), ("pitching_type_id", I), ("pitching_type_english_name", S)]
    return _seed(spark, fields, rows)


def dim_runners(spark: SparkSession) -> DataFrame:
    rows = [RUNNER_SENTINEL] + [(code + 1, code, label) for code, label in enumerate(RUNNER_STATES)]
    return _seed(spark, [("runner_key", I), ("runner_code", I), ("runner_description", S)], rows)


SEEDS = {
    "dim_inning": dim_inning,
    "dim_out_counts": dim_out_counts,
    "dim_pitching_counts": dim_pitching_counts,
    "dim_pitching_numbers": dim_pitching_numbers,
    "dim_pitching_results": dim_pitching_results,
    "dim_pitching_types": dim_pitching_types,
    "dim_runners": dim_runners,
}


def all_seeds(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: build(spark) for name, build in SEEDS.items()}

