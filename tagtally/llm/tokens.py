"""Token ids and token counts of texts, from a tokenizer's vocabulary file.

``.json`` files are read by ``tokenizers``, ``.model`` files by
``sentencepiece``. Ids are those of the library without begin, end or other
added tokens; special strings inside a text are treated as the library does
by default.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.words import SLICE_BYTES, lean, text_slices

# Words whose ids a worker keeps, about half a million; others are encoded once per slice of text.
REMEMBERED_BYTES = 10_000_000
# Text whose words are looked up at once; each time, all known words are hashed.
WORD_SLICE_BYTES = 4_000_000
# New words encoded at once; the library holds far more than ids for each.
WORDS_AT_ONCE = 2_000
# Longer texts are cut before they are encoded, where words can't be.
LONG_TEXT = 100_000
# Letters that stay one letter, whatever ASCII character follows; some others become a letter and a mark.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and (c.isascii() or c >= "\xc0"))
_PLAIN = re.compile(f"[{_LETTERS}]+")
# Such a letter and an ASCII mark or digit right after it.
_WORD_END = rf"([{_LETTERS}])([!-@\[-`{{-~])"
_SAFE_SPACE = re.compile(r"(?<=[a-z]) (?=[a-z])")


def _gathered(tokens: np.ndarray, ends: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the pieces ``found``, in a row, and where each piece starts and ends there."""
    sizes = np.diff(ends)[found]
    total = np.concatenate([[0], np.cumsum(sizes)])
    return tokens[np.repeat(ends[found] - total[:-1], sizes) + np.arange(total[-1])], total


class Encoder:
    """Encodes batches of texts, each piece of text once.

    Some vocabularies drop white space, so that every word is encoded on its
    own. Texts are then cut at all ASCII white space, and a word's ids are
    looked up from its second occurrence on. Where the vocabulary allows it,
    marks after a word are words of their own, so that it is known whatever
    follows it. For other vocabularies only long texts are cut, at single
    spaces between small letters, where no token can span the cut.
    """

    def __init__(self, path: str) -> None:
        self.spaced = path.endswith(".model")
        if self.spaced:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            self.encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        whole, blank, *words = self.encode(["a b\nc\td", " \n\t\r\v\f", "a", "b", "c", "d"])
        self.by_word = not blank and whole == list(chain.from_iterable(words))
        self.slice_bytes = WORD_SLICE_BYTES if self.by_word else SLICE_BYTES
        self.word_model = self._word_model(model) if self.by_word and not self.spaced else None
        self.words = pa.array([], pa.large_string())
        self.tokens = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # word i has tokens[ends[i] : ends[i + 1]]

    def _word_model(self, tokenizer):
        """The tokenizer's model, if runs of letters reach it whole, letter by letter.

        So they do where a run of letters ends at any other ASCII character, and
        no special string starts with a letter or is sought in changed text. Then
        most words needn't pass the tokenizer's slower rules for cutting texts.
        """
        special = tokenizer.get_added_tokens_decoder().values()
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(t.normalized or t.content[:1].isalpha() for t in special):
            return None
        self.special = [t.content for t in special]
        cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(part for part, _ in cut(tokenizer.normalizer.normalize_str(c))) for c in _LETTERS}
        others = [c for c in map(chr, range(33, 127)) if not c.isalpha()]
        tails = [c + tail for c in others for tail in ("", "s", "re", c)]
        letters, *found = self.encode([_LETTERS, *tails, *("ab" + t for t in tails)])
        direct = [[t.id for t in tokenizer.model.tokenize(w.translate(self.spelling))] for w in (_LETTERS, "ab")]
        apart = all(whole == direct[1] + tail for tail, whole in zip(found, found[len(tails) :]))
        return tokenizer.model if apart and letters == direct[0] else None

    def _split(self, texts: list[str | None]) -> pa.ListArray:
        """The words of each text, in the parts that are encoded on their own."""
        whole = cut = pa.array([text or "" for text in texts], pa.large_string())
        if self.word_model is not None:
            cut = pc.replace_substring_regex(whole, _WORD_END, r"\1 \2")
            for special in self.special:
                cut = pc.if_else(pc.match_substring(whole, special), whole, cut)
        return pc.ascii_split_whitespace(cut)

    def _codes(self, words: Sequence[str]) -> list[list[int]]:
        """The ids of each word."""
        if self.word_model is None:
            return self.encode(words)
        plain = [_PLAIN.fullmatch(w) for w in words]
        others = iter(self.encode([w for w, p in zip(words, plain) if not p]))
        tokenize, spelling = self.word_model.tokenize, self.spelling
        return [[t.id for t in tokenize(w.translate(spelling))] if p else next(others) for w, p in zip(words, plain)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words in a row, and how many each word has."""
        parts, sizes = [np.empty(0, np.uint32)], []
        for some in batched(words, WORDS_AT_ONCE):
            codes = self._codes(some)
            parts.append(np.fromiter(chain.from_iterable(codes), np.uint32))
            sizes += map(len, codes)
        return np.concatenate(parts), sizes

    def _by_word(self, texts: list[str | None], result: Callable) -> list:
        split = self._split(texts)
        words = split.flatten().dictionary_encode()
        known = pc.index_in(words.dictionary, value_set=self.words)
        new = words.dictionary.filter(known.is_null())
        ids, sizes = self._word_ids(new.to_pylist())
        tokens = np.concatenate([self.tokens, ids])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        numbers = known.fill_null(-1).to_numpy().copy()
        numbers[numbers < 0] = len(self.words) + np.arange(len(new))
        if self.words.nbytes + new.nbytes <= REMEMBERED_BYTES:
            self.words, self.tokens, self.ends = pa.concat_arrays([self.words, new]), tokens, ends
        return result(tokens, ends, numbers[words.indices.to_numpy()], split.offsets.to_numpy())

    @staticmethod
    def _lengths(tokens: np.ndarray, ends: np.ndarray, found: np.ndarray, cuts: np.ndarray) -> list[int]:
        total = np.concatenate([[0], np.cumsum(np.diff(ends)[found])])
        return np.diff(total[cuts]).tolist()

    @staticmethod
    def _ids(tokens: np.ndarray, ends: np.ndarray, found: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
        ids, total = _gathered(tokens, ends, found)
        return np.split(ids, total[cuts][1:-1])

    def _pieces(self, text: str) -> list[str]:
        pieces, start = [], 0
        while len(text) - start > LONG_TEXT and (cut := _SAFE_SPACE.search(text, start + LONG_TEXT)):
            pieces.append(text[start : cut.start()])
            start = cut.end() if self.spaced else cut.start()
        return [*pieces, text[start:]]

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        if self.by_word:
            return self._by_word(texts, self._ids) if texts else []
        pieces = [self._pieces(text or "") for text in texts]
        codes = iter(self.encode(list(chain.from_iterable(pieces))))
        return [np.fromiter(chain.from_iterable(next(codes) for _ in p), np.uint32) for p in pieces]

    def lengths(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        return self._by_word(texts, self._lengths) if self.by_word else [len(x) for x in self.ids(texts)]


def worker_encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``, kept from one task to the next.

    Functions of this package travel to workers by value, with fresh module
    globals for each task, so that what lasts is kept in a module of its own.
    """
    kept = sys.modules.setdefault("tagtally_llm_encoders", ModuleType("tagtally_llm_encoders")).__dict__
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]


def _counter(tokenizer: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, "text", encoder.slice_bytes):
                n = encoder.lengths(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    Whole texts are encoded in slices of equal bytes and only their lengths
    leave the workers. A null or empty text has no bytes and no tokens. Rows
    are counted one by one, whatever their ids; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lean(_counter(tokenizer)), "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
