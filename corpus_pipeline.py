"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data folder. Each result is materialised
in the shared scratch folder, so a lost executor requires recomputing at most part of one stage. If a work folder
is given, results are persisted there instead, and an interrupted job resumes after its last completed stage.

Every stage handles texts of any length without truncation and returns empty output for empty input. All but the
last leave row contents unchanged and preserve any extra columns, regardless of their names.
"""

import argparse
import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barflow.llm import queries
from barflow.llm.exact_dedup import drop_duplicates
from barflow.llm.mixing import assign_cyclic_weights, mix_sources
from barflow.llm.quality import keep_good
from barflow.llm.simhash import drop_near_duplicates
from barflow.session import get_session
from barflow.sources.folders import (
    Folder,
    read_or_compute,
    materialise,
    create_scratch_folder,
    scratch_scope,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null, empty and blank texts are dropped. Only the text is scored, so duplicate rows are all kept or all dropped.
    """
    return keep_good(
        docs, queries.train_quality_model(spark, sf_dir), queries.GOOD_FROM
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty, null ids rank last, and duplicate rows are reduced to one.
    """
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component of SimHash fingerprints.

    Texts with no words, including nulls, form one group. Null ids rank last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, queries.SIMHASH)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero to three times. Copies keep their id.

    Texts with no words are dropped, a null source sorts last, and rows sharing an id and source are sampled together.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest that maps each chunk of each document copy to its position in the training sequences.

    Every row is packed, even if its id is null or duplicated. A null or empty text becomes a single separator token.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    With ``work_dir``, stages already completed there for the same input files are skipped. Files are identified by
    path, so use a new work folder after overwriting an input file in place or changing a stage.
    """
    return _run_stages(spark, STAGES, sf_dir, work_dir)


def training_sequences(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like :func:`run`, but return training-ready sequences with their token ids and chunk boundaries."""
    return queries.build_training_sequences(
        _run_stages(spark, STAGES[:-1], sf_dir, work_dir)
    )


def _run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    sf_dir: str,
    work_dir: str | None,
) -> DataFrame:
    """Run ``stages`` in order, deleting each stage's intermediate tables when it completes.

    Without ``work_dir``, the previous stage's output is deleted as well.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    if work_dir:
        work_folder = Folder(spark, work_dir) / _input_digest(spark, sf_dir)
        for name, stage in stages:
            docs = read_or_compute(
                work_folder / name, partial(stage, spark, docs, sf_dir)
            )
        return docs
    for name, stage in stages:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialise(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _input_digest(spark: SparkSession, sf_dir: str) -> str:
    files = (
        path
        for name in ("documents", "labels")
        for path in queries.read_table(spark, sf_dir, name).inputFiles()
    )
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", metavar="FOLDER", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", metavar="OUTPUT", help="a new folder for the result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write token ids instead of places and checksums",
    )
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="keep every stage's result here, and resume from them",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    # Fail early: Spark would only detect an existing output path after all stages have run.
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        (training_sequences if args.sequences else run)(
            spark, args.data_dir, args.work
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
