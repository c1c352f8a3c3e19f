"""Awkward copies of the test tables. All values below are made up for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUMERIC_STRINGS = [
    "",
    " ",
    "NA",
    " 12 ",
    "+7",
    "-0",
    "+-7",
    "12.0",
    "1e3",
    "7\n",
    "\t7",
    "١٢",
    "0000000015",
    "999999999",
]
CODES = [
    "",
    " ",
    "qbs",
    "QBS ",
    "it's",
    "back\\slash",
    "`tick`",
    "é",
    "\U0001f600",
    "Ａ",
    "10",
    "2",
]
NON_FINITE = [float("nan"), float("inf"), float("-inf")]
TEXTS = [
    "",
    " \t ",
    'quote " comma , back\\slash \\" end\\',
    "line\nbreak\r\ncarriage\rreturn\x0bvertical",
    "no break İstanbul ΟΔΟΣ Straße Kelvin éclair 𝐀𝐁 ١٢٣",
    "see https://example.test/a?b=1 still and HTTP://kept http:// xhttps://glued.test",
    "12 345 a1 ab1 12ab __init__ THE the The",
    "word " * 3_000,
]
LINES = {
    "sms_lines": [
        "",
        "ham",
        "\t",
        " spam \tpadded",
        "HAM\tupper",
        "ham\n\tbroken",
        "spam\ta\tb\t",
    ]
    + [f"{tag}\t{text}" for text in TEXTS for tag in ("ham", "spam")],
    "flower_lines": [
        "",
        ",,,,",
        "1,2,3",
        "1,2,3,4",
        " 1 ,2.50,3,4, x ,y",
        "1,-2,3,4,x",
        "1.,2,3,4,x",
        "1,2,3,4\n,x",
    ],
    "life_lines": [
        "",
        "1 a",
        "1 a 70",
        "1  70 2000 r",
        "1 a +70.5 2000  r",
        "1 a -3 2000 R ",
        "1 a 7,5 2000 r",
    ],
}
# The key column of each table. Keys are never null and never replaced with edge-case values.
KEYS = {
    "flights": "record_id",
    "sms_lines": "line_id",
    "forum_posts": "post_id",
    "wine_samples": "sample_id",
    "flower_lines": "line_id",
    "pen_strokes": "sample_id",
    "life_lines": "line_id",
    "house_sales": "house_id",
    "outlet_sales": "row_id",
    "churn_accounts": "row_id",
    "embeddings": "vec_id",
}
NON_UNIQUE_KEYS = ("record_id", "house_id")
CODE_COLUMNS = (
    "unique_carrier",
    "origin",
    "dest",
    "tags",
    "item_type",
    "outlet_identifier",
    "district",
    "sale_date",
)


def _edge_case_values(table_name: str, field: pa.Field, sample) -> list:
    if field.name == "line":
        return LINES[table_name]
    if field.name == "post":
        return [None, *TEXTS]
    if field.name in CODE_COLUMNS:
        return [None, *CODES]
    if pa.types.is_string(field.type):
        return (
            [None, *NUMERIC_STRINGS]
            if table_name in ("flights", "pen_strokes")
            else [None, ""]
        )
    if pa.types.is_floating(field.type):
        return [None, *NON_FINITE]
    if pa.types.is_list(field.type):
        return [
            None,
            [],
            sample[:30],
            [None, *sample[1:]],
            [*sample[:4], NON_FINITE[0], *sample[5:]],
            [*sample, 1.5],
        ]
    return [None, 0, -1, 31] if pa.types.is_integer(field.type) else [None]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, adding one row for each edge-case value of each non-key column.

    To simulate skew, one record is duplicated until it makes up a third of the rows.
    """
    rng = random.Random(7)
    for name, key in KEYS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = table.to_pylist()
        edge_records = [
            {**rng.choice(records), field.name: edge_value}
            for field in table.schema
            if field.name != key
            for edge_value in _edge_case_values(name, field, records[0][field.name])
        ]
        records += [{**record, key: 2**62 + i} for i, record in enumerate(edge_records)]
        repeats = range(len(records) // 2)
        records += [
            records[1] if key in NON_UNIQUE_KEYS else {**records[1], key: -1 - i}
            for i in repeats
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{source_dir}/stop_words.parquet"),
        target_dir / "stop_words.parquet",
    )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in (*KEYS, "stop_words"):
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
