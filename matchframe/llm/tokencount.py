"""Token counts under a unigram vocabulary, worked out once per shared word beginning.

The best segmentation of a word's first characters does not depend on what
follows. So distinct words go into a trie, every node holds the best score of the
characters that lead to it, and words that begin alike share that work.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchframe.llm.common import read

START = "▁"


def pieces(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece model.

    Merge vocabularies rank their pieces but give no probabilities; by Zipf's law
    the piece of rank r has one in proportion to 1 / (r + 1).
    """
    model = SentencePieceProcessor(model_file=model_file)
    plain = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    ranked = sorted(plain, key=lambda k: (-model.get_score(k), k))
    total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
    return {model.id_to_piece(k): -math.log(r + 1) - total for r, k in enumerate(ranked)}


class TrieCounter(dict):
    """Token count of every word seen; asking for a new word adds it.

    Among equally likely segmentations the one of fewer tokens counts. A character that no
    piece holds is written as its UTF-8 bytes, one token each.
    """

    MOST_NODES, MOST_WORDS, LONGEST = 300_000, 600_000, 200

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        self.byte = min(vocabulary.values(), default=0.0) - 10
        self.restart()

    def restart(self) -> None:
        """An empty trie; the counts of words seen stay."""
        self.children: list[dict[str, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]  # log-probability, minus tokens

    def step(self, word: str, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        """The best way to write ``word[:end]``, given ``best`` for every shorter beginning."""
        n = len(word[end - 1].encode("utf-8", "replace"))
        top, fewest = best[end - 1][0] + n * self.byte, best[end - 1][1] - n
        known = self.vocabulary
        for at in range(max(0, end - self.longest), end):
            piece = word[at:end]
            if piece in known:
                score, tokens = best[at]
                score += known[piece]
                if score > top or score == top and tokens - 1 > fewest:
                    top, fewest = score, tokens - 1
        return top, fewest

    def __missing__(self, word: str) -> int:
        if len(self.children) > self.MOST_NODES:
            self.restart()
        if len(self) > self.MOST_WORDS:
            self.clear()
        text = START + word
        best, node = [self.best[0]], 0
        for end, char in enumerate(text, 1):
            if end > self.LONGEST:  # the far end of very long words is not shared
                best.append(self.step(text, end, best))
                continue
            child = self.children[node].get(char)
            if child is None:
                child = self.children[node][char] = len(self.children)
                self.children.append({})
                self.best.append(self.step(text, end, best))
            node = child
            best.append(self.best[node])
        if len(text) <= self.LONGEST:
            self[word] = -best[-1][1]
        return -best[-1][1]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row's whole text.

    Words are divided by white space. Null and empty texts have none. Repeated rows
    come back repeated; other columns are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces(model_file))  # a vocabulary, whatever the corpus

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = TrieCounter(vocabulary.value)
        for texts in batches:
            words = [(t or "").split() for t in texts]
            yield pd.DataFrame({"n_words": list(map(len, words)), "n_tokens": [sum(map(trie.__getitem__, w)) for w in words]}, dtype="int64")

    return docs.select("doc_id", F.pandas_udf(counted, "n_words bigint, n_tokens bigint")("text").alias("n")).select("doc_id", "n.*")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document under the 32,000-piece vocabulary that TOKENIZER_DIR holds."""
    return count_tokens(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
