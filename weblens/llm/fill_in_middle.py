"""Fill-in-middle training texts: a text's middle moves to its end, behind marks.

A text is cut into units, which are words with the white space before them. Two
hashes of the document id choose where its prefix and its middle end. The
prefix-suffix-middle form is ``<P>prefix<S>suffix<M>middle``, the
suffix-prefix-middle form ``<S>suffix<P>prefix<M>middle``. Other texts stay plain.

Each batch is one chain of Arrow kernels over whole columns: texts are split into
lists of units, the lists are flattened with the number of the text each unit
comes from, units are told apart by their place in the text, and the lists of
each part are built again and joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A unit ends where white space follows other text. Bytes are matched, so the last byte of a letter will do.
_UNIT_END = rb"([^\t-\r ])([\t-\r ])"
#: Stands between units while they are split. No UTF-8 text holds this byte.
_CUT = b"\xff"
_SLICE = 512
_RESULT = "n BIGINT, prefix_chars BIGINT, middle_chars BIGINT, output STRING"


def _modulo(value: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def _joined(units: pa.Array, counts: pa.Array) -> pa.Array:
    """Consecutive runs of ``counts`` units, each joined to one piece."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts)])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, units), pa.scalar(b"", pa.large_binary()))


def _chars(pieces: pa.Array) -> pa.Array:
    return pc.utf8_length(pieces.view(pa.large_string())).cast(pa.int64())


def rearranged(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.StructArray:
    """Units, prefix and middle length and new text of each text; the hashes ``first`` and ``second`` place the cuts."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    units = pc.split_pattern(pc.replace_substring_regex(texts, _UNIT_END, rb"\1" + _CUT + rb"\2"), _CUT)
    held = pc.list_value_length(units).cast(pa.int64())  # an empty text is split into one empty unit
    n = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar(0, pa.int64()), held)
    cuts = _modulo(first, pc.add(n, 1)), _modulo(second, pc.add(n, 1))
    start, end = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, text = pc.list_flatten(units), pc.list_parent_indices(units)
    before = pc.subtract(pc.cumulative_sum(held), held)  # units of earlier texts
    place = pc.subtract(pa.array(np.arange(len(flat))), before.take(text))
    in_prefix, in_suffix = pc.less(place, start.take(text)), pc.greater_equal(place, end.take(text))
    prefix = _joined(flat.filter(in_prefix), start)
    middle = _joined(flat.filter(pc.invert(pc.or_(in_prefix, in_suffix))), pc.subtract(end, start))
    suffix = _joined(flat.filter(in_suffix), pc.subtract(held, end))

    p, s, m, nothing = (pa.scalar(mark.encode(), pa.large_binary()) for mark in (PREFIX, SUFFIX, MIDDLE, ""))
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
    plain = pc.equal(forms, "plain")
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(forms, "psm"), psm, spm))
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays(
        [n, pc.if_else(plain, none, _chars(prefix)), pc.if_else(plain, none, _chars(middle)),
         output.view(pa.large_string()).cast(pa.string())], ["n", "prefix_chars", "middle_chars", "output"])


def _in_slices(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    columns = texts, forms, first, second
    parts = [rearranged(*(c.slice(at, _SLICE) for c in columns)) for at in range(0, len(texts), _SLICE)]
    return pa.concat_arrays(parts) if parts else rearranged(*columns)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with
    the suffix first. The choice depends on seed and id alone, so equal rows have
    equal results. Texts stay plain (and have no lengths) if they are null or
    empty, hold one of the marks, or have no id. A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (F.when(h3.isNull() | (whole == "") | marked | (h3 % 100 >= percent), "plain")
            .when(h4 % 100 < spm_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), form.alias("form"),
                       F.coalesce(h1, F.lit(0)).alias("h1"), F.coalesce(h2, F.lit(0)).alias("h2"))
    found = rows.select("doc_id", "form", F.arrow_udf(_in_slices, _RESULT)("text", "form", "h1", "h2").alias("found"))
    return found.select("doc_id", "found.n", "form", "found.prefix_chars", "found.middle_chars", "found.output")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = parts[1], parts[2], parts[3]
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
