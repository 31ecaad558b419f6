"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree: its leaves are stretches of text that are encoded on their own, and every node
holds the characters and the tokens below it. An edit encodes the leaves it touches, with as much beside them as the
tokenizer looks at, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder
from eventide.llm.words import slices

LEAF = 512  # bytes of text in a leaf, about


def heap(leaves: list[int]) -> list[int]:
    """A segment tree of sums: node k has the children 2k and 2k + 1; the second half are the leaves."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for k in range(width - 1, 0, -1):
        nodes[k] = nodes[2 * k] + nodes[2 * k + 1]
    return nodes


def _find(nodes: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, the last one with text if there is none, and where the leaf begins."""
    k, begin = 1, 0
    at = min(at, nodes[1] - 1)
    while k < len(nodes) // 2:
        k *= 2
        if at - begin >= nodes[k]:
            begin += nodes[k]
            k += 1
    return k, begin


def _put(nodes: list[int], k: int, value: int) -> None:
    change = value - nodes[k]
    while k and change:
        nodes[k] += change
        k //= 2


def _parts(before: str, after: str) -> bool:
    """Whether the tokenizer always begins anew between two characters."""
    return ("!" <= before <= "~" or "À" <= before <= "߿") and after in "\t\n\v\f\r "


class CountedText:
    """A text with its trees of characters and tokens. ``encoded`` counts the characters that edits had encoded."""

    def __init__(self, text: str, chars: list[int], tokens: list[int], vocabulary: str):
        self.text, self.chars, self.tokens, self.encoder, self.encoded = text, chars, tokens, encoder(vocabulary), 0

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` up to ``end`` by ``new``; places past the end of the text are its end."""
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        text = self.text[:start] + new + self.text[end:]
        grown = len(new) - (end - start)
        first, begin = _find(self.chars, start) if size else (len(self.chars) // 2, 0)
        last, stop = _find(self.chars, max(end - 1, start)) if size else (first, 0)
        stop += self.chars[last]
        while begin and not (begin < stop + grown and _parts(text[begin - 1], text[begin])):
            first, begin = _find(self.chars, begin - 1)
        while stop < size and not (stop + grown and _parts(text[stop + grown - 1], text[stop + grown])):
            last, at = _find(self.chars, stop)
            stop = at + self.chars[last]
        region = text[begin : stop + grown]
        for k in range(first + 1, last + 1):
            _put(self.chars, k, 0)
            _put(self.tokens, k, 0)
        _put(self.chars, first, len(region))
        _put(self.tokens, first, len(self.encoder.tokenizer.encode_batch_fast([region], add_special_tokens=False)[0].ids))
        self.text = text
        self.encoded += len(region)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The trees of ``docs`` (doc_id, text): doc_id, chars and tokens. The count of a text is ``tokens[1]``.

    A null text is an empty one, with a tree of zeros.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                chars, tokens, offsets = encoder(vocabulary).count(rows.column("text"), LEAF)
                chars, tokens, cuts = chars.tolist(), tokens.tolist(), offsets.tolist()
                trees = [[heap(leaves[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for leaves in (chars, tokens)]
                yield pa.record_batch([rows.column("doc_id"), *(pa.array(t, pa.list_(pa.int32())) for t in trees)], ["doc_id", "chars", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, chars array<int>, tokens array<int>")


def recount(docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Apply ``edits`` (doc_id, seq, start, end, new) to the texts of ``docs`` and to their trees, by seq.

    Each edit counts characters of the text that the edits before it left. Returns doc_id, the edited text, chars,
    tokens, n_tokens_before, n_tokens and encoded_chars for each document with edits; doc_id must be unique.
    """
    schema = "doc_id long, text string, chars array<int>, tokens array<int>, n_tokens_before long, n_tokens long, encoded_chars long"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                out = []
                for r in rows.to_pylist():
                    counted = CountedText(r["text"] or "", r["chars"], r["tokens"], vocabulary)
                    before = counted.tokens[1]
                    for e in r["edits"]:
                        counted.edit(e["start"], e["end"], e["new"] or "")
                    out.append((r["doc_id"], counted.text, counted.chars, counted.tokens, before, counted.tokens[1], counted.encoded))
                names = ["doc_id", "text", "chars", "tokens", "n_tokens_before", "n_tokens", "encoded_chars"]
                kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    listed = edits.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("seq", "start", "end", "new"))).alias("edits"))
    return docs.select("doc_id", "text").join(trees, "doc_id").join(listed, "doc_id").mapInArrow(apply, schema)
