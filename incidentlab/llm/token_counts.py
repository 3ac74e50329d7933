"""Token counts under a unigram vocabulary, without writing the tokens.

The best segmentation of a word is found by dynamic programming from its first
letter on: the forward score of a prefix is the best sum of piece scores that
spells it.  Words with a common prefix share these scores, so the new words of
a batch go into a trie, here their sorted order, and each prefix is worked out
once.  The count at a word's last letter is its number of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.textscan import HashCache, slices, span_hashes, sums_by_text, words_of

_SPACE = "▁"


class UnigramVocabulary(NamedTuple):
    """Log score of each piece, length of the longest, and the score of a byte without a piece."""
    scores: dict[str, float]
    longest: int
    byte_score: float


def load_vocabulary(model_file: str) -> UnigramVocabulary:
    """Pieces of a SentencePiece file, scored by Zipf's law over their rank.

    The file's own order is by frequency, the commonest first; its control and
    byte pieces are not words and are left out.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (rank + 3) for rank in range(len(pieces))))
    scores = {piece: -math.log(rank + 3) - total for rank, piece in enumerate(pieces)}
    return UnigramVocabulary(scores, max(map(len, pieces), default=1), min(scores.values(), default=0.0) - 5)


def count_tokens(words: list[str], vocabulary: UnigramVocabulary) -> list[int]:
    """Number of tokens in the best segmentation of each word, with a space before it.

    A character without a piece is spelled in bytes.  Of equally good
    segmentations the one with fewer tokens counts.
    """
    scores, longest, byte_score = vocabulary
    out = [0] * len(words)
    path = _SPACE
    first = (scores.get(_SPACE, 3 * byte_score), -1 if _SPACE in scores else -3)
    # Forward score and negated count of every prefix of the current word.
    forward: list[tuple[float, int]] = [(0.0, 0), first]
    for i in sorted(range(len(words)), key=words.__getitem__):
        word = _SPACE + words[i]
        shared = 1
        for a, b in zip(path[1:], word[1:]):
            if a != b:
                break
            shared += 1
        del forward[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            score, tokens = forward[end - 1]
            best = (score + size * byte_score, tokens - size)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, tokens = forward[start]
                    if (score + piece, tokens - 1) > best:
                        best = (score + piece, tokens - 1)
            forward.append(best)
        path = word
        out[i] = -forward[-1][1]
    return out


def document_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """doc_id, n_words and n_tokens of every row.

    Words are runs without ASCII white space; null, empty and blank texts have
    none.  Repeated rows count each time; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = HashCache()
        for batch in batches:
            counts = np.zeros((2, len(batch)), np.int64)
            for texts in slices(batch.column(1)):
                words = words_of(texts)
                raw = texts.data.tobytes()

                def tokens(at: np.ndarray) -> list[int]:
                    return count_tokens([raw[a:b].decode() for a, b in zip(
                        words.start[at].tolist(), words.end[at].tolist())], shared.value)

                each = cache.look_up(span_hashes(texts.data, words.start, words.end), tokens)
                rows = slice(texts.first, texts.first + texts.count)
                counts[0, rows], counts[1, rows] = np.diff(words.ptr), sums_by_text(each, words.ptr)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts[0]), pa.array(counts[1])],
                                             names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_tokens bigint")
