"""Exact token counts from a tokenizer compiled into a finite-state transducer."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from barflow.llm.batches import share, make_text_udf
from barflow.llm.frames import text_or_empty
from barflow.llm.tokenizer import CompiledTokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``n_bytes`` (UTF-8) and ``n_tokens`` columns.

    Tokens are never materialised: the transducer's transitions carry counts, which a prefix scan sums over the
    chunks of a text (see ``transducer``). Requires no shuffle, and only the merge list is broadcast.

    Null or empty text has zero bytes and zero tokens, and long texts are never truncated. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    tokenizer = share(docs.sparkSession, CompiledTokenizer(tokenizer_path))
    count_udf = make_text_udf(
        lambda texts: pa.array(tokenizer.value.count(texts)), "long"
    )
    text = text_or_empty(text_col)
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    )
