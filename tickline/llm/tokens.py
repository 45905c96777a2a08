"""Exact token counts of byte-level BPE, also of every prefix of a text.

A byte-level BPE tokenizer cuts a text into pieces (words with the space before them, numbers,
signs, white space) and encodes each piece alone. So the count at a piece's end is the count at
its start plus the piece's own: one running sum over the pieces holds the count of every prefix
that ends with a word, and a cut or a budget is a look-up in it. Pieces are found with numpy for
many texts at once, and each distinct piece is encoded once per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickline.llm.arrow import CHUNK, chunks, mix, stretch_hashes
from tickline.llm.common import read

LETTER, NUMBER, SIGN, SPACE, UNKNOWN = 0, 1, 2, 3, 4
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe these are pieces of their own
#: Distinct pieces remembered by a worker (some 16 bytes each); beyond that it starts afresh.
REMEMBERED = 4_000_000


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, as the tokenizer format lays down."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does, without special tokens being added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        pre = described["pre_tokenizer"] or {}
        if pre.get("type") != "ByteLevel" or not pre.get("use_regex", True) or pre.get("add_prefix_space") or described["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = [t["content"] for t in described["added_tokens"]]
        signs = _byte_signs()
        ranks = {bytes(signs[c] for c in token): n for token, n in described["model"]["vocab"].items() if token not in self.special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in described["model"]["merges"]]
        order = [described["model"]["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError(f"{path} has merges in another order than its token ids")
        self.encoding = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _kind(self, char: str) -> int:
        """Asks the library to which kind of piece a character belongs."""
        alone = self.library.pre_tokenizer.pre_tokenize_str
        return next((k for k, sign in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")) if len(alone(sign + char)) == 1), SPACE)

    def pieces(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start in the joined texts (code points), and which characters are white space."""
        kind = self.kinds[codes]
        if (kind == UNKNOWN).any():
            for c in np.unique(codes[kind == UNKNOWN]):
                self.kinds[c] = self._kind(chr(c))
            kind = self.kinds[codes]
        n = len(codes)
        edge = np.zeros(n + 1, bool)
        edge[starts] = True
        changed = np.concatenate([[True], kind[1:] != kind[:-1]]) | edge[:-1]
        white = kind == SPACE
        # The last white character before something else stands alone; a plain space joins what follows.
        last = white & np.concatenate([kind[1:] != SPACE, [False]]) & ~edge[1:]
        joins = np.concatenate([[False], (last & (codes == 32))[:-1]])
        begin = np.where(white, changed | last, changed & ~joins)
        quotes = np.flatnonzero((codes == 39) & begin)
        end_of = starts[np.searchsorted(starts, quotes, "right")] if len(quotes) else quotes
        for at, end in zip(quotes, end_of):
            tail = "".join(map(chr, codes[at + 1 : min(at + 3, end)]))
            if ending := next((e for e in ENDINGS if tail.startswith(e)), None):
                begin[at + 1] = False
                after = at + 1 + len(ending)
                if after < end and not (white[after]):
                    begin[after] = True
        return np.flatnonzero(begin), white

    def running(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ends, tokens up to them, whether they end a word, and each text's place, for the joined texts."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), starts
        begin, white = self.pieces(codes, starts)
        end = np.append(begin[1:], len(codes))
        hashes = stretch_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), begin, end)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            fresh, where = np.unique(hashes[new], return_index=True)
            where = np.flatnonzero(new)[where]
            if len(self.hashes) and len(self.hashes) + len(fresh) > REMEMBERED:
                self._forget()
                return self.running(texts)
            counts = [len(self.encoding.encode_ordinary(codes[b:e].tobytes().decode("utf-32-le"))) for b, e in zip(begin[where], end[where])]
            place = np.searchsorted(self.hashes, fresh)
            self.hashes, self.counts = np.insert(self.hashes, place, fresh), np.insert(self.counts, place, counts)
            at = np.searchsorted(self.hashes, hashes)
        return end, np.cumsum(self.counts[at], dtype=np.int64), ~white[end - 1], starts

    def count(self, texts: list[str], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text, and the code points of its longest beginning of whole words within ``limit`` tokens."""
        end, upto, word, starts = self.running(texts)
        total = np.concatenate([[0], upto])
        first, last = np.searchsorted(end, starts[:-1], "right"), np.searchsorted(end, starts[1:], "right")
        tokens = total[last] - total[first]
        # The last piece that ends a word within the limit: look up the budget, then step back over white space.
        within = np.searchsorted(upto, total[first] + limit, "right")
        words = np.maximum.accumulate(np.concatenate([[0], np.where(word, np.arange(1, len(end) + 1), 0)]))
        cut = words[np.minimum(within, last)]
        fits = np.where(cut > first, np.concatenate([[0], end])[cut] - starts[:-1], 0)
        fits = np.where(tokens <= limit, np.diff(starts), fits)
        for k, text in enumerate(texts):
            if any(s in text for s in self.special):  # such a string is one token, which only the library cuts out
                got = self.library.encode(text, add_special_tokens=False)
                tokens[k] = len(got.ids)
                fits[k] = len(text) if tokens[k] <= limit else got.offsets[limit][0]
                while len(self.library.encode(text[: fits[k]], add_special_tokens=False).ids) > limit:
                    fits[k] -= 1
        return tokens, fits

    def prefixes(self, text: str) -> list[int]:
        """The token count of every prefix of a text without special strings: a look-up up to its last whole word, plus the rest."""
        end, upto, word, _ = self.running([text])
        stops = [(0, 0), *[(int(e), int(n)) for e, n, w in zip(end, upto, word) if w]]
        out, k = [], 0
        for i in range(len(text) + 1):
            while k + 1 < len(stops) and stops[k + 1][0] <= i:
                k += 1
            rest = self.running([text[stops[k][0] : i]])[1]
            out.append(stops[k][1] + (int(rest[-1]) if len(rest) else 0))
        return out


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Adds ``n_tokens`` and ``fits`` to ``docs``; a null text counts as empty.

    ``fits`` is how many code points a cut to ``limit`` tokens keeps when it falls behind a whole word.
    ``tokenizer`` is a byte-level BPE file that every executor has under this path.
    """
    @F.pandas_udf("n_tokens long, fits long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer)
        for part in parts:
            texts = part.fillna("").tolist()
            sizes = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            found = [counter.count(texts[a:b], limit) for a, b in chunks(sizes, CHUNK // 2)]
            yield pd.DataFrame({"n_tokens": np.concatenate([f[0] for f in found]), "fits": np.concatenate([f[1] for f in found])})

    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "fits")]
    return docs.select(*own, counted("text").alias("_counted")).select(*own, "_counted.n_tokens", "_counted.fits")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds 1,024 tokens, and how much of it a cut there keeps."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"), path)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fits")
