"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between words. Where words end is kept as a compressed set of
offsets, which finds the k-th word's end directly, so a text is scanned once
however many cuts are drawn from it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlens.llm import words

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Containers of up to so many offsets are lists; fuller ones are bitmaps.
_LIST_LIMIT = 4096


class OffsetSet:
    """A set of offsets in containers for 65,536 neighbouring values each.

    A container is a sorted list, a bitmap, or a list of runs, whichever is
    smallest. The number of offsets before each container is kept, so select()
    first finds the container and then the place within it.
    """

    def __init__(self, offsets: np.ndarray):
        """offsets are distinct and increasing."""
        high = offsets >> 16
        begins = np.flatnonzero(np.append(True, high[1:] != high[:-1])[:len(high)])
        self.before = np.append(begins, len(offsets))
        self.high = high[begins]
        self.containers = [_container((offsets[a:b] & 0xFFFF).astype(np.uint16)) for a, b in zip(self.before, self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        kind, values = self.containers[at]
        return (int(self.high[at]) << 16) + _SELECT[kind](values, k - int(self.before[at]))


def _container(low: np.ndarray) -> tuple[str, np.ndarray]:
    breaks = np.flatnonzero(np.diff(low) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(low), 8192):
        first = np.append(0, breaks)
        return "runs", np.stack([low[first].astype(np.int64), first])
    if len(low) <= _LIST_LIMIT:
        return "list", low
    bits = np.zeros(65536, np.uint8)
    bits[low] = 1
    return "bitmap", np.packbits(bits, bitorder="little")


def _select_run(runs: np.ndarray, k: int) -> int:
    run = int(np.searchsorted(runs[1], k, side="right")) - 1
    return int(runs[0, run]) + k - int(runs[1, run])


def _select_bit(bitmap: np.ndarray, k: int) -> int:
    counts = np.cumsum(np.bitwise_count(bitmap), dtype=np.int64)
    byte = int(np.searchsorted(counts, k, side="right"))
    rest = k - (int(counts[byte - 1]) if byte else 0)
    return 8 * byte + int(np.flatnonzero(np.unpackbits(bitmap[byte:byte + 1], bitorder="little"))[rest])


_SELECT = {"list": lambda values, k: int(values[k]), "runs": _select_run, "bitmap": _select_bit}


def unit_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where each begins, where its units end, and which units are whose.

    A unit is a word with the white space before it; white space at the end of
    a text is a unit of its own.
    """
    data, offsets = words.text_bytes(texts)
    _, ends, first = words.word_spans(data, offsets)
    last = np.where(first[1:] > first[:-1], ends[np.maximum(first[1:], 1) - 1] if len(ends) else 0, offsets[:-1])
    open_end = last < offsets[1:]
    at = first[1:][open_end]
    return data, offsets, np.insert(ends, at, offsets[1:][open_end]), first + np.append(0, np.cumsum(open_end))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add n_units, form, prefix_chars, middle_chars and fim_text to docs.

    `rate` percent of the texts are rearranged, `suffix_first` percent of those
    as suffix, prefix, middle (form spm) and the others as prefix, suffix,
    middle (psm); the rest are plain. What happens to a document depends on the
    seed and its doc_id alone. Empty texts and those that contain one of the
    marks stay plain. A NULL text is empty; rows without a doc_id share one draw.
    Lengths are in characters and NULL for plain texts. Columns of docs that
    have one of the added names are replaced.
    """
    added = {"n_units": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "fim_text": T.StringType()}
    kept = docs.drop(*added)
    others = [F.col(f"`{c}`") for c in kept.columns if c != "text"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)))
    packed = kept.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"), draws.alias("draws"))

    def rearrange(batches):
        for batch in words.small_batches(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            data, offsets, ends, first = unit_ends(texts)
            draw = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            n = np.diff(first)
            marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
            moved = (n > 0) & ~marked & (draw[:, 2] % 100 < rate)
            out, form, lengths = texts.to_pylist(), ["plain"] * len(texts), np.zeros((2, len(texts)), np.int64)
            for k in np.flatnonzero(moved):
                units = OffsetSet(ends[first[k]:first[k + 1]] - offsets[k])
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                a, b = (units.select(cut - 1) if cut else 0 for cut in sorted(int(x) % (int(n[k]) + 1) for x in draw[k, :2]))
                prefix, middle, suffix = (part.decode() for part in (text[:a], text[a:b], text[b:]))
                form[k] = "spm" if draw[k, 3] % 100 < suffix_first else "psm"
                out[k] = (f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if form[k] == "spm"
                          else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
                lengths[:, k] = len(prefix), len(middle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(n), pa.array(form), *(pa.array(x, mask=~moved) for x in lengths), pa.array(out, pa.string())],
                ["row", "text", *added])

    schema = T.StructType([*packed.drop("draws").schema.fields, *(T.StructField(c, t) for c, t in added.items())])
    return packed.mapInArrow(rearrange, schema).select(
        *(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in kept.columns), *added)


def original_text(fim_text: Column, form: Column) -> Column:
    """The text that fill_in_middle rearranged."""
    part = F.split(fim_text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", fim_text)
            .when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
