"""Fill-in-the-middle: documents with their parts moved, so that a model learns to fill gaps.

A text is cut at two random places between units, a unit being a word with the white space before
it. The three parts are written in another order behind markers: ``psm`` as prefix, suffix,
middle and ``spm`` as suffix, prefix, middle. The rest of the documents stay ``plain``.

Whole Arrow batches go through ``pyarrow.compute``: texts become lists of units, which are
flattened with their parent's index, numbered, filtered by part and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
_END = b"\xff"  # never part of UTF-8 text
ADDED = ("units", "form", "prefix_chars", "middle_chars", "output")


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All units of the texts in order and the index of the text that each belongs to."""
    marked = pc.replace_substring_regex(texts, pattern=_UNIT, replacement=rb"\0" + _END)
    lists = pc.split_pattern(marked, pattern=_END)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(units), 0)  # nothing follows a text's last end mark
    return units.filter(real), parents.filter(real).to_numpy()


def _join(units: pa.Array, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One text for each list of chosen units."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), units.filter(pa.array(chosen))), b"")


def _chars(texts: pa.Array) -> pa.Array:
    return pc.cast(pc.utf8_length(texts.cast(pa.string(), safe=False)), pa.int64())


def rearrange(texts: pa.Array, draws: np.ndarray, moved_percent: int, spm_percent: int) -> list[pa.Array]:
    """The columns ``ADDED`` for binary texts; ``draws`` has four random numbers for each."""
    units, parents = _units(texts)
    count = np.bincount(parents, minlength=len(texts))
    place = np.arange(len(parents)) - (np.cumsum(count) - count)[parents]
    cuts = np.sort(draws[:, :2] % (count + 1)[:, None], axis=1)
    first, last = cuts[parents].T
    prefix = _join(units, place < first, cuts[:, 0])
    middle = _join(units, (place >= first) & (place < last), cuts[:, 1] - cuts[:, 0])
    suffix = _join(units, place >= last, count - cuts[:, 1])

    marked = [pc.match_substring(texts, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = pc.or_(pc.or_(marked[0], marked[1]), marked[2])
    plain = pc.or_(plain, pa.array((count == 0) | (draws[:, 2] % 100 >= moved_percent)))
    is_spm = pa.array(draws[:, 3] % 100 < spm_percent)
    p, s, m = (pa.scalar(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE))
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b"")
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b"")
    nothing = pa.scalar(None, pa.int64())
    return [
        pa.array(count, pa.int64()),
        pc.if_else(plain, "plain", pc.if_else(is_spm, "spm", "psm")),
        pc.if_else(plain, nothing, _chars(prefix)),
        pc.if_else(plain, nothing, _chars(middle)),
        pc.if_else(plain, texts, pc.if_else(is_spm, spm, psm)).cast(pa.string(), safe=False),
    ]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    moved_percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    batch_bytes: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``output``, the text rearranged for infilling, and how it was made.

    Adds (replacing columns of the same name) ``units``, ``form`` (``plain``, ``psm`` or
    ``spm``), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``. The draws depend
    on ``seed`` and the row's id alone, so reruns agree and repeated rows get equal outputs; a null
    id draws like an empty one. Null and empty texts give an empty plain output, and texts that
    contain a marker stay plain, so ``restored_text`` always gives the text back.
    """
    kept = docs.drop(*ADDED)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    schema = StructType([*kept.schema])
    for name in ADDED:
        schema.add(name, StringType() if name in ("form", "output") else LongType())
    at = kept.columns.index(text_column)

    def batches_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = pc.fill_null(pc.binary_length(whole.column(at)), 0).to_numpy(zero_copy_only=False)
            ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // batch_bytes)) + 1
            for low, high in zip([0, *ends], [*ends, len(whole)], strict=True):
                batch = whole.slice(low, high - low)
                texts = pc.fill_null(batch.column(at).cast(pa.binary()), b"")
                drawn = pc.list_flatten(batch.column(batch.num_columns - 1)).to_numpy().reshape(-1, 4)
                added = rearrange(texts, drawn, moved_percent, spm_percent)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=schema.names)

    return kept.withColumn("_draws", draws).mapInArrow(batches_out, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
