"""Toxicity scoring with a subword classifier trained on a labelled sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.arrays import decode_strings
from hivegauge.llm.examples import collect_examples, sample_labelled_examples
from hivegauge.llm.rows import unpack_rows, pack_row, text_or_empty
from hivegauge.llm.subword_model import SubwordModel, SubwordSettings, fit_subword_model
from hivegauge.llm.tasks import prepare_workers, iter_text_slices


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> SubwordModel:
    """Train a classifier on texts joined by ``doc_id`` to their ``toxic`` label (0 or 1).

    The training sample is capped at ``max_rows`` full texts and ``max_bytes`` per class, regardless
    of corpus size. Null and conflicting labels are ignored. With no training examples, every text
    scores 0.5.
    """
    examples = collect_examples(
        sample_labelled_examples(docs, labels, "toxic", max_rows, max_bytes)
    )
    return fit_subword_model(
        decode_strings(examples["text"]), examples["label"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from each row's full ``text``.

    No shuffle is needed, and the broadcast model's size is bounded by its bucket count. Null and
    empty texts are scored from the model's bias, and identical texts get identical scores. Other
    columns pass through, but an existing ``toxicity`` is replaced. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = iter_text_slices([pa.record_batch({"text": texts})])
            scores = [
                broadcast_model.value.probabilities(decode_strings(chunk["text"]))
                for chunk in chunks
            ]
            yield pa.array(np.concatenate([np.empty(0), *scores]))

    return unpack_rows(
        docs.select(pack_row(), text_or_empty()), {"toxicity": toxicity("text")}
    )
