"""Byte-pair encoding and decoding of texts of any length in constant memory.

Both directions are transducers: text or ids go in part by part, and what comes out is
final. The encoder can promise this because a merge list looks only so far ahead.
Whether two neighbours merge depends on what the right one has become by then, which
depends on merges of lower rank further right, and so on; ranks fall along such a
chain, so the longest chain bounds the text that can matter. ``BytePairs`` computes this
bound from the merge list. A token that starts at least so far before the end of the
known text is stable, even in the middle of a word without end.

Most words are short and come again, so their ids are kept in a table of fixed size.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from handin.llm.documents import read_documents
from handin.llm.tokens import byte_letters, default_vocabulary

#: White space as the vocabulary sees it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How the vocabulary splits a text into words, which are encoded one by one.
WORD = regex.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)

#: The kinds of characters that a word consists of, but for a space before it.
SPACES = regex.compile(rf"[{WHITE}]+")
RUNS = [SPACES, regex.compile(r"\p{L}+"), regex.compile(r"\p{N}+"), regex.compile(rf"[^{WHITE}\p{{L}}\p{{N}}]+")]

#: Cuts a text at the ends of words that plain characters show, which is much faster.
LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
CHUNK = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+(?=[\x00-@\[-`{{-\x7f]|\Z)| ?[!-/:-@\[-`{{-~]+(?=[\x00- 0-9A-Za-z]|\Z)"
    rf"| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)

#: Characters of a word that are read before it counts as long.
LONG_WORD = 512

#: Characters encoded at a time, and tokens decoded at a time.
PART = 1 << 16

#: Short words whose ids are kept, at most.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 32

#: Stands for the rank of two neighbours that never merge.
NEVER = 1 << 60


class BytePairs:
    """A byte-level merge list: its ranks, the bytes of its tokens, and how far it looks ahead."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        ids = settings["model"]["vocab"]
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in special}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.id_of_byte = [ids[c] for c in letters]

        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in settings["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault((ids[left], ids[right]), len(self.merged))
            self.merged.append(ids[left + right])
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Bytes from the start of a token on that can decide where it ends."""
        size = {i: len(b) for i, b in self.bytes_of.items()}
        made: dict[int, tuple[int, int]] = {}  # token: the one it starts with, and what making it may look at
        taken: dict[int, int] = {}  # token: what merging it with its right neighbour may look at
        for (left, right), rank in self.ranks.items():
            # The right neighbour must have been made, through all its beginnings, and not taken since.
            seen, begin = max(size[right], taken.get(right, 0)), right
            while begin in made:
                begin, needed = made[begin]
                seen = max(seen, needed)
            reach = size[left] + seen
            made[self.merged[rank]] = (left, reach)
            taken[left] = max(taken.get(left, 0), reach)
        return max(taken.values(), default=1)

    def _merge(self, data: bytes) -> list[int]:
        """Ids of a piece of a word: the neighbours of lowest rank merge first, the leftmost of equals."""
        ids, rank_of = [self.id_of_byte[b] for b in data], self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            i = ranks.index(rank)
            ids[i : i + 2] = [self.merged[rank]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NEVER)
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NEVER)
        return ids

    def stable_ids(self, word: bytearray, ended: bool) -> bytes:
        """Take from the start of a word what no further byte can change; all of it if it has ended."""
        found, window = [], 2 * self.lookahead
        while len(word) > window:
            at = 0
            for i in self._merge(word[:window]):
                if at + self.lookahead > window:
                    break
                found.append(i)
                at += len(self.bytes_of[i])
            del word[:at]
        if ended:
            found += self._merge(word)
            word.clear()
        return array("I", found).tobytes()


class WordTable(dict):
    """Ids by word, filled in as words are looked up."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs

    def __missing__(self, text: str) -> bytes:
        ids = b"".join(self.pairs.stable_ids(bytearray(word, "utf-8"), True) for word in WORD.findall(text))
        if len(text) <= KEPT_LENGTH and len(self) < KEPT_WORDS:
            self[text] = ids
        return ids


class TokenStream:
    """Encodes one text that arrives in parts. Ids are unsigned 32-bit numbers of the machine's order."""

    def __init__(self, words: WordTable):
        self.words = words
        self.held = ""  # text whose words may not have ended
        self.run: regex.Pattern | None = None  # inside a long word: the characters that continue it
        self.word = bytearray()  # the bytes of the long word that are not encoded yet

    def _words(self, pattern: re.Pattern | regex.Pattern, last: bool) -> list[str]:
        """Take the words from the held text that further text cannot change.

        Two characters after a word settle its end: an apostrophe may start a short form.
        """
        found, end = pattern.findall(self.held), len(self.held)
        while found and not last and end > len(self.held) - 2:
            end -= len(found.pop())
        self.held = self.held[end:]
        return found

    def _long_word(self, last: bool) -> bytes:
        """Take what is there of a long word."""
        match = self.run.match(self.held)
        end = match.end() if match else 0
        ended = last or end < len(self.held)
        if self.run is SPACES and not (last and end == len(self.held)):
            end = max(end - 1, 0)  # the last white space before a word is apart or belongs to the word
        self.word += self.held[:end].encode()
        self.held = self.held[end:]
        if ended:
            self.run = None
        return self.words.pairs.stable_ids(self.word, ended)

    def push(self, text: str, last: bool = False) -> bytes:
        """The ids that are certain now; with ``last``, all that are left."""
        self.held += text
        found = []
        if self.run:
            found.append(self._long_word(last))
            if self.run:
                return found[0]
        found += map(self.words.__getitem__, self._words(CHUNK, last))
        if len(self.held) > LONG_WORD:
            found += map(self.words.__getitem__, self._words(WORD, last))
        if len(self.held) > LONG_WORD:
            word = WORD.match(self.held).group()
            self.run = next(run for run in RUNS if run.match(word[-1]))
            if self.run is not SPACES and word[0] == " ":
                self.word += b" "
                self.held = self.held[1:]
            found.append(self._long_word(last))
        return b"".join(found)


class TextStream:
    """Decodes ids that arrive in parts. A character comes out once all its bytes are there."""

    def __init__(self, pairs: BytePairs):
        self.bytes_of = pairs.bytes_of
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: bytes, last: bool = False) -> str:
        return self.decoder.decode(b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))), last)


@lru_cache(maxsize=1)
def word_table(path: str) -> WordTable:
    """The worker process's words."""
    return WordTable(BytePairs(path))


def encode(text: str, words: WordTable) -> bytes:
    stream = TokenStream(words)
    return b"".join(stream.push(text[at : at + PART], at + PART >= len(text)) for at in range(0, len(text), PART))


def decode(ids: bytes, pairs: BytePairs) -> str:
    stream, part = TextStream(pairs), 4 * PART
    return "".join(stream.push(ids[at : at + part], at + part >= len(ids)) for at in range(0, len(ids), part))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the text's ``ids``, little-endian unsigned 32-bit integers, as binary.

    A null or empty text has no ids: empty binary. Repeated rows and null ids stay as they
    are; other columns are dropped. What looks like a control token in a text is text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_table(vocabulary)
        for batch in batches:
            ids = [encode(text.as_py() or "", words) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(ids, pa.binary())], names=[id_col, "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"`{id_col}` {texts.schema['id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the ``text`` of every row's ``ids``, as ``encode_texts`` returns them; null ids give an empty text.

    Bytes that are not UTF-8 become replacement characters. An id that the vocabulary lacks
    raises an error.
    """
    others = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = word_table(vocabulary).pairs
        for batch in batches:
            texts = [decode(ids.as_py() or b"", pairs) for ids in batch["ids"]]
            columns = [*(batch[c] for c in others), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "text"])

    kept = encoded.select(*others)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("text", StringType())]))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the text they give back."""
    vocabulary = default_vocabulary()
    decoded = decode_ids(encode_texts(read_documents(spark, data_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
