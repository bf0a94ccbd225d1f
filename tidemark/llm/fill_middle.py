"""Fill-in-the-middle texts: two cuts at word boundaries, and the middle part moved to the end."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class ArrayContainer:
    """Few numbers below 65536, listed."""

    def __init__(self, low: np.ndarray) -> None:
        self.low = low

    def select(self, k: int) -> int:
        return int(self.low[k])


class RunContainer:
    """Numbers below 65536 in few unbroken runs: each run's first number and how many come before it."""

    def __init__(self, first: np.ndarray, before: np.ndarray) -> None:
        self.first, self.before = first, before

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


class BitmapContainer:
    """Many numbers below 65536, a bit each, in 64-bit words."""

    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(1 << 16, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - int(self.before[word])])


class BoundarySet:
    """A compressed set of text offsets that finds its k-th member without being unpacked.

    Offsets are kept by their high bits in containers of 65536; each container
    is a list, a bitmap or runs, whichever takes the least memory. How many
    offsets come before each container is kept too, so a search over containers
    and one look inside the right one find a member.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        keys, begin = np.unique(offsets >> 16, return_index=True)
        self.keys = keys
        self.before = np.append(begin, len(offsets))
        self.containers = [self._container((offsets[a:b] & 0xFFFF).astype(np.uint16))
                           for a, b in zip(self.before[:-1], self.before[1:])]

    @staticmethod
    def _container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
        starts = np.concatenate([[0], np.flatnonzero(np.diff(low) != 1) + 1])
        bytes_listed, bytes_in_runs, bytes_as_bits = 2 * len(low), 4 * len(starts), 8192
        if bytes_in_runs < min(bytes_listed, bytes_as_bits):
            return RunContainer(low[starts], starts)
        return ArrayContainer(low) if bytes_listed <= bytes_as_bits else BitmapContainer(low)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The member with ``k`` smaller ones."""
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return (int(self.keys[at]) << 16) + self.containers[at].select(k - int(self.before[at]))


def word_ends(text: str) -> np.ndarray:
    """Offsets at which words end, each word with the white space before it; white space at the end is one more."""
    x = np.frombuffer(text.encode("utf-32-le"), "<u4")
    space = (x == 32) | ((x >= 9) & (x <= 13))
    last = ~space
    last[:-1] &= space[1:]
    last[-1:] = True
    return np.flatnonzero(last) + 1


def character_ends(text: str) -> np.ndarray:
    return np.arange(1, len(text) + 1)


UNITS = {"word": word_ends, "character": character_ends}


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   unit: str = "word", markers: tuple[str, str, str] = MARKERS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut whole texts in a prefix, a middle and a suffix, and write the middle last.

    ``percent`` of the documents are cut, at two places drawn evenly among all
    boundaries of ``unit`` (``"word"`` or ``"character"``); of these,
    ``suffix_first_percent`` begin with the suffix. Draws depend on ``seed`` and the
    document's id alone, so rows with one id are cut alike and a repeated run
    gives the same texts. Returns per row: ``doc_id``, ``n`` (units), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null
    when plain) and ``output``. ``markers`` stand before the prefix, the suffix
    and the middle. Texts that hold a marker, and empty or null ones, stay
    plain. A null id counts as an id without digits. Texts of any length are cut
    whole; other columns are ignored, and an empty table gives no rows.
    """
    ends, (at_prefix, at_suffix, at_middle) = UNITS[unit], markers

    def cut(key: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
        one, other, chosen, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
        if not text:
            return 0, PLAIN, None, None, text
        bounds = BoundarySet(ends(text))
        n = len(bounds)
        if chosen % 100 >= percent or any(m in text for m in markers):
            return n, PLAIN, None, None, text
        a, b = (bounds.select(k - 1) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            return n, SUFFIX_FIRST, a, b - a, f"{at_suffix}{suffix}{at_prefix}{prefix}{at_middle}{middle}"
        return n, PREFIX_FIRST, a, b - a, f"{at_prefix}{prefix}{at_suffix}{suffix}{at_middle}{middle}"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, texts = (c.to_pylist() for c in batch.slice(at, 500).columns)
                n, form, prefix, middle, output = zip(*(cut(k, t or "") for k, t in zip(keys, texts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"{text_col} text").mapInArrow(
        rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    in_order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return (F.when(form == PREFIX_FIRST, in_order(1, 3, 2)).when(form == SUFFIX_FIRST, in_order(2, 3, 1))
            .otherwise(output))
