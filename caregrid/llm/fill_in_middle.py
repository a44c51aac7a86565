"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle moves to the end.

Cuts are drawn in lines or in characters, but texts are cut as UTF-8 bytes.  Each block of texts keeps a sparse
index of its exceptions: where a character of several bytes starts, and how many bytes beyond one it has.  A binary
search in it turns a byte cut into a character cut or back; between two exceptions both differ by a constant, so
plain ASCII text costs nothing.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .frames import map_texts
from .textblocks import text_blocks

#: Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class WideCharacters:
    """Where the characters of several bytes start in a block of UTF-8 bytes, and their bytes beyond the first."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
        self.characters = self.starts - self.excess[:-1]

    def character_at(self, position):
        """The number of characters before a byte position that starts a character."""
        return position - self.excess[np.searchsorted(self.starts, position)]

    def byte_at(self, character):
        """The byte position at which a character starts."""
        return character + self.excess[np.searchsorted(self.characters, character)]


def drawn(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12)]


def fill_in_middle(documents: DataFrame, unit: str = "line", changed_percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = 7, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output for every row of ``documents`` (doc_id, text).

    A text of ``n`` units (``line``, with its line feed, or ``character``) is cut after two of them, drawn from 0 to
    ``n``.  ``form`` tells how ``output`` is built:

    * ``psm``: prefix, suffix, middle, each behind its mark;
    * ``spm``: suffix, prefix, middle, in ``suffix_first_percent`` of the cases;
    * ``plain``: the text itself, if it is empty, holds one of the marks, or isn't among ``changed_percent``.

    The lengths count characters and are null for plain texts.  A null text counts as empty.  Rows that repeat a doc_id
    get the same draws, and a null doc_id has draws of its own.  Other columns are left out.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be line or character, not {unit}")
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in marks)
    any_mark = re.compile(b"|".join(re.escape(mark.encode()) for mark in marks))

    def cut(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                wide = WideCharacters(data)
                line_ends = np.flatnonzero(data == 0x0A) + 1
                doc_ids = batch["doc_id"].slice(row, len(offsets) - 1)
                rows = []
                for doc_id, start, stop in zip(doc_ids.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    text = data[start:stop].tobytes()
                    first, second, change, order = drawn(doc_id, seed)
                    if unit == "line":
                        before = int(np.searchsorted(line_ends, start, side="right"))
                        ends = line_ends[before:int(np.searchsorted(line_ends, stop, side="right"))]
                        n = len(ends) + (stop > (ends[-1] if len(ends) else start))
                    else:
                        n = int(wide.character_at(stop) - wide.character_at(start))
                    if not text or change % 100 >= changed_percent or any_mark.search(text):
                        rows.append((n, "plain", None, None, text))
                        continue
                    units = np.sort([first % (n + 1), second % (n + 1)])
                    if unit == "line":
                        cuts = np.concatenate([[start], ends, [stop]])[units]
                        characters = wide.character_at(cuts) - wide.character_at(start)
                    else:
                        cuts, characters = wide.byte_at(units + wide.character_at(start)), units
                    a, b = (cuts - start).tolist()
                    prefix, middle, suffix = prefix_mark + text[:a], middle_mark + text[a:b], suffix_mark + text[b:]
                    suffix_first = order % 100 < suffix_first_percent
                    output = suffix + prefix + middle if suffix_first else prefix + suffix + middle
                    rows.append((n, "spm" if suffix_first else "psm", int(characters[0]), int(characters[1] - characters[0]), output))
                n, form, prefix_chars, middle_chars, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()),
                     pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut,
                     "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str | Column, form: str | Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))  # the first is empty
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))
