"""Token ids of whole texts, by a tokenizers vocabulary file, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"

#: Words, and parts of words, whose ids a worker remembers (about 150 bytes each).
REMEMBERED = 500_000

#: Texts in which lower-casing goes letter by letter and no letters combine.
PLAIN_TEXT = re.compile(r"[\t-\r -~\u00a1-\u024f]*")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their ids, for a lower-case vocabulary with word ends (JSON text).

    No token spans white space, so a text's ids are those of its words in order, and a
    word's ids are those of the parts into which the vocabulary's own pattern splits it.
    Each lower-case word or part is encoded once, many in one call, and told apart by the
    tokens that end a part. A worker keeps the function, with what it has learned, for its
    next task.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    steps = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"]
    split_word = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")).findall
    ends_part = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_part[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    # Parts are lower-case and split already: for them the same model needs no other steps.
    part_tokenizer = Tokenizer(tokenizer.model)
    part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    known: dict[str, bytes] = {}

    def learn_parts(new: list[str]) -> None:
        lines = [" ".join(new[i:i + 200]) for i in range(0, len(new), 200)]
        found = part_tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(line.ids, "<u4") for line in found])
        ends = (4 * np.flatnonzero(ends_part[ids]) + 4).tolist()
        coded = ids.tobytes()
        known.update(zip(new, [coded[a:b] for a, b in pairwise([0, *ends])], strict=True))

    def learn(new: set[str], odd: set[str]) -> None:
        for word in new & odd:
            known[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        new -= odd
        parts = set(filter(str.isalpha, new))
        # Most other words are letters and one mark.
        split = {w: (w[:-1], w[-1]) if w[:-1].isalpha() else split_word(w) for w in new - parts}
        if unknown := list(parts.union(*split.values()).difference(known)):
            learn_parts(unknown)
        known.update({word: b"".join([known[p] for p in its]) for word, its in split.items()})

    def words_of(text: bytes, odd: set[str]) -> list[str]:
        if PLAIN_TEXT.fullmatch(whole := text.decode()):
            return whole.lower().split()
        words = [word.decode() for word in text.split()]
        plain = [PLAIN_TEXT.fullmatch(word) for word in words]
        odd.update(word for word, is_plain in zip(words, plain) if not is_plain)
        return [word.lower() if is_plain else word for word, is_plain in zip(words, plain)]

    def encode(texts: list[bytes]) -> list[bytes]:
        odd: set[str] = set()
        split = [words_of(text, odd) for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        if new := set().union(*split).difference(known):
            learn(new, odd)
        return [b"".join(map(known.__getitem__, its)) for its in split]

    return encode


def token_ids(spark: SparkSession, text: str, end_id: int, vocabulary: str | None = None,
              piece_tokens: int | None = None) -> Column:
    """Column with the ids of the text column ``text`` (null: none) and ``end_id`` after them, as binary.

    With ``piece_tokens`` it is an array instead: the ids in pieces of that many, the last may be shorter.
    """
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = text_encoder(shared.value)
        for batch in batches:
            texts = [t or b"" for t in batch]
            ids = [ids + end for i in range(0, len(texts), 500) for ids in encode(texts[i:i + 500])]
            if piece_tokens:
                size = 4 * piece_tokens
                ids = [[whole[i:i + size] for i in range(0, len(whole), size)] for whole in ids]
            yield pd.Series(ids, dtype=object)

    return F.pandas_udf(encoded, "array<binary>" if piece_tokens else "binary")(F.col(text).cast("binary"))
