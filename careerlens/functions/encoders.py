"""Pluggable text encoders.

The default encoder is :func:`careerlens.functions.text.hashed_bag_of_words`, a native Spark
expression.  :func:`model_encoder` wraps any batch model (for example a transformer loaded
from local files) as an Arrow-batched iterator pandas UDF: the model is loaded once per
Python worker and called on whole batches, never per row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.functions.text import ENCODER_MAX_TOKENS, hashed_bag_of_words


def model_encoder(load: Callable[[], Callable[[list[str]], np.ndarray]], dim: int,
                  batch_rows: int = 256) -> Callable[[Column], Column]:
    """Turn ``load() -> encode(texts) -> array (n, dim)`` into a ``Column -> Column`` encoder.

    Blank or null texts give ``dim`` zeros without calling the model.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load()
        for texts in batches:
            values = texts.tolist()
            blank = [t is None or not str(t).strip() for t in values]
            out = np.zeros((len(values), dim), dtype=np.float32)
            pending = [i for i, b in enumerate(blank) if not b]
            for start in range(0, len(pending), batch_rows):
                chunk = pending[start:start + batch_rows]
                out[chunk] = np.asarray(model([values[i] for i in chunk]), dtype=np.float32)
            yield pd.Series(list(out))

    return lambda column: encode(column)


def token_encoder(vectors: DataFrame, max_tokens: int = ENCODER_MAX_TOKENS) -> Callable[[Column], Column]:
    """An encoder that averages word vectors, from a model table (token, vector).

    A text is lower-cased and split at single spaces; of its first ``max_tokens`` words, those that
    equal a token count, each time they occur.  Texts without any give zeros.  Tokens whose vector
    has not the usual length or holds anything but finite numbers are unknown.  The table is a
    model of fixed size and goes to every executor once.
    """
    rows = [(row["token"], row["vector"]) for row in vectors.select("token", "vector").collect()
            if row["token"] and row["vector"] and all(x is not None and np.isfinite(x) for x in row["vector"])]
    dim = Counter(len(vector) for _, vector in rows).most_common(1)[0][0] if rows else 1
    rows = [(token, vector) for token, vector in rows if len(vector) == dim]
    table = np.array([vector for _, vector in rows] + [[0.0] * dim])
    model = vectors.sparkSession.sparkContext.broadcast(({token: k for k, (token, _) in enumerate(rows)}, table))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def average(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places, table = model.value
        for batch in batches:
            out = []
            for words in batch:
                known = [places[w] for w in words if w in places] if words is not None else []
                out.append(table[known].mean(axis=0) if known else table[-1])
            yield pd.Series(out, index=batch.index, dtype=object)

    # Words are cut before they leave the JVM, so a long text costs no more than a short one.
    return lambda text: average(F.slice(F.filter(F.split(F.lower(text), " ", -1), lambda w: w != ""), 1, max_tokens))


def embed_columns(df, columns: dict[str, str], encoder: Callable[[Column], Column] = hashed_bag_of_words):
    """Add one vector column per ``{output: text column}`` using ``encoder``."""
    for out, text in columns.items():
        df = df.withColumn(out, encoder(F.col(text)))
    return df
