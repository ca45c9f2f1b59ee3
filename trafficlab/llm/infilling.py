"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A language model trained on such texts learns to fill a gap from what stands
before and after it.  A text is cut between units, a unit being a run of the
letters A-Z and a-z or any other single character, so no word is split.  There
are three forms:

* ``psm``: ``<P>prefix<S>suffix<M>middle``
* ``spm``: ``<S>suffix<P>prefix<M>middle``
* ``plain``: the text as it is

The cuts and the form follow from a hash of ``doc_id`` alone: they do not
depend on the text's neighbours or on the partitioning, and a repeated run gives
the same examples.  Every step works on whole Arrow columns, and no row leaves
its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.corpus import id_and_text, read, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

# One unit of UTF-8 text, matched byte by byte.
_UNIT = r"[A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
# A byte that UTF-8 never uses marks the end of every unit.
_END = b"\xff"

_EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


def _hashed_numbers(seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _remainder(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def _joined_by_row(pieces: pa.Array, counts: pa.Array) -> pa.Array:
    """The first ``counts[0]`` pieces as one value, the next ``counts[1]`` as the second, and so on."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts)])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, pieces), pa.scalar(b"", pa.large_binary()))


def _characters(value: pa.Array) -> pa.Array:
    text = value.cast(options=pc.CastOptions(pa.large_string(), allow_invalid_utf8=True))
    return pc.utf8_length(text).cast(pa.int64())


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut every text at its two hashed places and join the parts in the order of its form."""
    for batch in text_slices(batches):
        text, form = batch.column("text").cast(pa.large_binary()), batch.column("form")
        units = pc.split_pattern(pc.replace_substring_regex(text, pattern=_UNIT, replacement=b"\\0" + _END), _END)
        # The mark behind the last unit adds an empty piece, so a list has one piece more than units.
        pieces = pc.list_value_length(units).cast(pa.int64())
        cuts = [_remainder(batch.column(name), pieces) for name in ("cut_a", "cut_b")]
        first, last = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

        row, flat = pc.list_parent_indices(units), pc.list_flatten(units)
        before = pc.subtract(pc.cumulative_sum(pieces), pieces)
        ordinal = pc.subtract(pa.array(np.arange(len(flat))), before.take(row))
        in_prefix, up_to_middle = pc.less(ordinal, first.take(row)), pc.less(ordinal, last.take(row))
        prefix = _joined_by_row(flat.filter(in_prefix), first)
        middle = _joined_by_row(flat.filter(pc.and_not(up_to_middle, in_prefix)), pc.subtract(last, first))
        suffix = _joined_by_row(flat.filter(pc.invert(up_to_middle)), pc.subtract(pieces, last))

        p, s, m, nothing = (pa.scalar(mark.encode(), pa.large_binary()) for mark in (PREFIX, SUFFIX, MIDDLE, ""))
        psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
        spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
        plain = pc.equal(form, PLAIN)
        output = pc.if_else(plain, text, pc.if_else(pc.equal(form, SPM), spm, psm))
        absent = pa.scalar(None, pa.int64())
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": pc.subtract(pieces, 1), "form": form,
            "prefix_chars": pc.if_else(plain, absent, _characters(prefix)),
            "middle_chars": pc.if_else(plain, absent, _characters(middle)),
            "text": output.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))})


def infilling_examples(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, text``: one example per document.

    ``n`` is the number of units.  The prefix ends, and the middle ends, after a
    number of units from 0 to ``n``, each place equally likely, so any part may
    be empty.  Of the texts, ``plain_percent`` stay as they are, and so does a
    text that is empty or null or contains one of the marks; their
    ``prefix_chars`` and ``middle_chars`` are null.  Of the others,
    ``spm_percent`` become ``spm``.  Rows that repeat a ``doc_id`` are cut each
    by the same hash.  A task holds about 30 times the bytes of 2 MB of text, or
    of its longest text.
    """
    cut_a, cut_b, kind, order = _hashed_numbers(seed)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (kind % 100 >= 100 - plain_percent), PLAIN)
             .when(order % 100 < spm_percent, SPM).otherwise(PSM))
    return (id_and_text(docs)
            .select("doc_id", "text", form.alias("form"), cut_a.alias("cut_a"), cut_b.alias("cut_b"))
            .mapInArrow(_rearranged, _EXAMPLES))


def restored_text(text: str | Column, form: str | Column) -> Column:
    """The original text of an example."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    # Only the three marks themselves can match: a text that contains one stays plain.
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == PSM, F.concat(part[1], part[3], part[2]))
             .when(form == SPM, F.concat(part[2], part[3], part[1])).otherwise(text))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of the example and of the text restored from it."""
    examples = infilling_examples(read(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(restored_text("text", "form").cast("binary"), 256).alias("restored_sha256"))
