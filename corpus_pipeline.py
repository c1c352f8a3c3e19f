"""Build token files from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last return input rows unmodified, including any extra columns.
Every stage accepts an empty table.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Add ``--resume`` to continue after a failure.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.documents import unnest_document, nest_document
from fitloom.llm.jaccard_join import drop_near_duplicates
from fitloom.llm.mixing import mix_sources
from fitloom.llm.queries import quality_model, token_checksums
from fitloom.llm.token_files import is_write_complete, read_tokens, write_tokens
from fitloom.runtime import new_work_dir, repartition_small_scan
from fitloom.session import build_session
from fitloom.sources.tables import current_version, read_table, write_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with the quality classifier. Without labels, only null and wordless texts are dropped."""
    return quality_model(docs, read_table(spark, data_dir, "labels")).accepted(
        repartition_small_scan(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% similarity on five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(repartition_small_scan(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, data_dir, "benchmark")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the token budget. Null counts as a source."""
    return unnest_document(
        mix_sources(
            nest_document(docs, *map(F.col, ["doc_id", "source", "text"]))
        ).documents
    )


def write_token_files(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids in ascending document id order, nulls last, and read back each row's position and checksum.

    The write is skipped if an interrupted run already completed it in ``folder``.
    """
    folder = folder or new_work_dir(spark, "tokens")
    if not is_write_complete(spark, folder):
        write_tokens(docs, folder)
    return token_checksums(read_tokens(spark, folder))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_sources),
    ("tokens", write_token_files),
]


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final stage's output.

    In ``output_dir``, each stage's table is written under the stage name and the token files under ``token_files``.
    ``resume`` reuses the stages completed there by a run on the same input; without it, no such outputs may exist.
    """
    output_dir = output_dir or new_work_dir(spark, "corpus")
    token_dir = f"{output_dir}/token_files"
    stages = dict(STAGES, tokens=partial(write_token_files, folder=token_dir))
    completed = [
        name for name in stages if current_version(spark, f"{output_dir}/{name}")
    ]
    has_tokens = is_write_complete(spark, token_dir)
    if (completed or has_tokens) and not resume:
        raise FileExistsError(
            f"{output_dir} holds an earlier run; resume it or name a new folder"
        )
    if completed != list(stages)[: len(completed)] or (
        has_tokens and len(completed) < len(stages) - 1
    ):
        raise ValueError(
            f"{output_dir} lacks the table of a stage that later outputs were made from"
        )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages.items():
        if name not in completed:
            write_table(stage(spark, docs, data_dir), output_dir, name)
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="new folder for the stages' tables and the token files"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage finished in output_dir",
    )
    options = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        options.data_dir,
        options.output_dir,
        resume=options.resume,
    )
