"""How many word pieces greedy longest-match splitting gives each text.

A trie of the vocabulary carries failure links, as in string-matching
automata: when no piece continues the current match, the link leads to the
state reached after cutting off the longest pieces, and a stored number says how
many pieces that cut off. So each character of a word is looked at once, and no
piece is ever built. Every distinct word is counted once per Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.words import KeyTable, slices, sums, words

_PARTS = re.compile(r"\w+|[^\w\s]")
_START, _INNER = 0, 1


class PieceCounter:
    """Counts pieces by a vocabulary of word-initial pieces and of inner ones, which continue a word."""

    def __init__(self, initial: Iterable[str], inner: Iterable[str]) -> None:
        self.next: dict[tuple[int, str], int] = {}
        nodes: list[tuple[int, str]] = [(0, ""), (0, "")]
        whole = {_INNER: False}
        for root, pieces in ((_START, initial), (_INNER, inner)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if (node, letter) not in self.next:
                        self.next[node, letter] = len(nodes)
                        nodes.append((node, letter))
                    node = self.next[node, letter]
                if piece:
                    whole[node] = True
        # Parents come before their children only within one piece, so go by depth.
        depth = [0] * len(nodes)
        for node in range(2, len(nodes)):
            depth[node] = depth[nodes[node][0]] + 1
        self.link: list[int | None] = [None] * len(nodes)
        self.cut = [0] * len(nodes)
        for node in sorted(range(2, len(nodes)), key=depth.__getitem__):
            if whole.get(node):
                self.link[node], self.cut[node] = _INNER, 1
                continue
            parent, letter = nodes[node]
            back, cut = self.link[parent], self.cut[parent]
            while back is not None and (back, letter) not in self.next:
                cut, back = cut + self.cut[back], self.link[back]
            if back is not None:
                self.link[node], self.cut[node] = self.next[back, letter], cut

    def word(self, word: str) -> int:
        """Pieces of one word; 1, the unknown piece, if the vocabulary can't spell it."""
        node, count, follow, link, cut = _START, 0, self.next, self.link, self.cut
        for letter in word:
            while (after := follow.get((node, letter))) is None:
                if link[node] is None:
                    return 1
                count, node = count + cut[node], link[node]
            node = after
        while node != _INNER:
            if link[node] is None:
                return 1
            count, node = count + cut[node], link[node]
        return count

    def text(self, text: str) -> int:
        """Pieces of a text: runs of letters, digits and underscores are words, other visible characters stand alone."""
        return sum(map(self.word, _PARTS.findall(text)))


def sentencepiece_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """Word-initial and inner pieces of a sentencepiece model, which marks word starts with U+2581."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in plain]
    return [p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if "▁" not in p]


_counters: dict[str, tuple[PieceCounter, KeyTable, list[np.ndarray]]] = {}


def count_word_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` (runs between white space) and ``n_pieces`` for each row of ``doc_id, text``.

    ``vocabulary`` is a sentencepiece model file that every executor can read.
    NULL and empty texts have no words and no pieces. Repeated rows are counted
    each; other columns are ignored.
    """

    def count(batches):
        if vocabulary not in _counters or _counters[vocabulary][1].size > 5_000_000:
            _counters[vocabulary] = PieceCounter(*sentencepiece_vocabulary(vocabulary)), KeyTable(), [np.zeros(0, np.int32)]
        counter, table, counts = _counters[vocabulary]
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), fold_case=False, part_stops=True)
                row = table.find(found.key)
                missing = np.flatnonzero(row < 0)
                if len(missing):
                    new, where = np.unique(found.key[missing], return_index=True)
                    spans = zip(found.start[missing[where]].tolist(), found.end[missing[where]].tolist())
                    each = [counter.text(found.data[a:b].tobytes().decode()) for a, b in spans]
                    counts[0] = np.concatenate([counts[0], np.array(each, np.int32)])
                    table.add(new)
                    row[missing] = table.find(found.key[missing])
                columns = [part.column("doc_id"), pa.array(np.diff(found.bounds)), pa.array(sums(counts[0][row], found.bounds))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
