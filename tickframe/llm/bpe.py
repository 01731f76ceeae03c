"""Byte-pair encoding of whole texts, and decoding, with the vocabulary of a tokenizer file.

The encoding of a piece of text follows from that of its prefixes.  Each prefix has
one last token: of the tokens that the prefix ends with, the one that goes together with
the last token of what is before it.  An automaton finds the tokens that end at each
position; two tokens go together if no merge across their border would have come
before those that made them.  With the last token of every prefix known, the way back from the
end gives the encoding, in time proportional to the length.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain
from string import ascii_lowercase

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tickframe._workers import ship_by_value
from tickframe.llm.shared import forget_late, pieces, split_texts

END = "\n"  # stands for the end of a word, as one letter that no token has
NEVER = 1 << 60
REMEMBERED, LONGEST = 400_000, 4_000  # number and length of chunks whose ids are remembered
PAIRS = 2_000_000  # pairs of tokens that are remembered


class Encoder:
    """Encoder for the text of a tokenizer file with a BPE model that marks the ends of words.

    Raises ValueError for a file with other features.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        suffix = model.get("end_of_word_suffix")
        other = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        flags = [k for t in added for k in ("single_word", "lstrip", "rstrip", "normalized") if t[k]]
        if model["type"] != "BPE" or not suffix or other or flags or parts["decoder"] or any(re.search(r"\s", t["content"]) for t in added):
            raise ValueError(f"not a plain BPE model with word ends: {other + flags}")
        self.special = {t["content"]: t["id"] for t in added}
        self.special_pattern = re.compile("(" + ("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)") + ")")
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.letters_stay = [word for word, _ in self.split(ascii_lowercase)] == [ascii_lowercase]  # in one word, as they are

        self.merges, self.halves = defaultdict(dict), {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            whole = model["vocab"][left + right]
            if whole in self.halves:
                raise ValueError("a token is made by more than one merge")
            left, right = model["vocab"][left], model["vocab"][right]
            self.merges[left][right], self.halves[whole] = rank, (left, right, rank)
        self.automaton, self.lengths, self.fitting = ahocorasick.Automaton(), {}, []
        for token, number in model["vocab"].items():
            letters = token[:-len(suffix)] + END if token.endswith(suffix) and token != suffix else token
            self.fitting.append({})  # tokens met before this one: whether they fit
            self.automaton.add_word(letters, (len(letters) - 1, number, self.fitting[-1]))
            self.lengths[number] = len(letters)
        self.automaton.make_automaton()
        self.edges, self.words, self.known, self.pairs = ({}, {}), {}, {}, 0  # of tokens; ids of words and of chunks met; pairs in fitting

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token while it is made, from the last to the first, and the merge that ends each."""
        known = self.edges[side]
        if token not in known:
            known[token], part, until = [(token, NEVER)], token, NEVER
            while part in self.halves:
                until, part = self.halves[part][2], self.halves[part][side]
                known[token].append((part, until))
        return known[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge across the border comes before those that take its parts away.

        Of equal merges, the one further left comes first.
        """
        for a, until_a in self.edge(left, 1):
            merges = self.merges.get(a)
            if merges:
                for b, until_b in self.edge(right, 0):
                    rank = merges.get(b)
                    if rank is not None and rank < until_a and rank <= until_b:
                        return False
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word, whose letters stand for bytes."""
        last, done = [-1] + [None] * (len(word) + 1), -1  # the last token of each prefix
        for at, (back, token, fitting) in self.automaton.iter(word + END):
            if at == done:
                continue
            before = last[at - back]
            try:
                fits = fitting[before]
            except KeyError:
                self.pairs += 1
                fits = fitting[before] = before is not None and (before < 0 or self.fits(before, token))
            if fits:
                last[at + 1], done = token, at
        found, end = [], len(word) + 1
        while end:
            found.append(last[end])
            end -= self.lengths[last[end]]
        return tuple(found[::-1])

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """The ids of text without ASCII white space."""
        found = []
        for part in self.special_pattern.split(chunk):
            if part in self.special:
                found.append(self.special[part])
            else:
                for word, _ in self.split(self.normalize(part)):
                    found += self.encode_word(word)
        return tuple(found)

    def word_ids(self, word: str) -> tuple[int, ...]:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = self.encode_word(word)
        return ids

    def encode_chunks(self, chunks: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each chunk; the rules of the file split them all in one go if none has special tokens or white space of other kinds."""
        joined = b" ".join(chunks).decode()
        parts = self.normalize(joined).split(" ")
        if self.special_pattern.search(joined) or len(parts) != len(chunks):
            return [self.encode_chunk(chunk.decode()) for chunk in chunks]
        mixed = [part for part in parts if not (self.letters_stay and part.isascii() and part.isalpha())]
        found, own, at, end = {}, (), 0, len(mixed[0]) if mixed else 0
        for word, (start, _) in self.split(" ".join(mixed)):
            while start >= end:
                found[mixed[at]], own, at = own, (), at + 1
                end += 1 + len(mixed[at])
            own += self.word_ids(word)
        found |= dict.fromkeys(mixed[at + 1:], ()) | {part: own for part in mixed[at:at + 1]}
        return [found[part] if part in found else self.word_ids(part) for part in parts]

    def chunk_ids(self, chunks: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each chunk, from memory if it was met before."""
        known = self.known
        known.setdefault(b"", ())
        new = list(set(chunks).difference(known))
        if new:
            known.update(zip(new, self.encode_chunks(new)))
        found = list(map(known.__getitem__, chunks))
        if any(len(chunk) > LONGEST for chunk in new):
            known.clear()
            self.words.clear()
        forget_late(known, REMEMBERED)
        forget_late(self.words, REMEMBERED)
        if self.pairs > PAIRS:
            self.pairs = 0
            for memory in self.fitting:
                memory.clear()
        return found

    def encode(self, text: str | bytes) -> list[int]:
        """The ids of a text.  Its words end at white space at the latest, so chunks between it are encoded by themselves."""
        return list(chain.from_iterable(self.chunk_ids((text.encode() if isinstance(text, str) else text).split())))

    def encode_column(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text; each distinct chunk of the column is looked up once."""
        parts = split_texts(column)
        chunks = parts.flatten().dictionary_encode()
        found = self.chunk_ids(chunks.dictionary.cast(pa.large_binary()).to_pylist())
        ids = pa.array(np.fromiter(chain.from_iterable(found), np.int32))
        ids = lists(np.fromiter(map(len, found), np.int64, len(found)), ids).take(chunks.indices)
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        return lists(np.diff(ends[np.concatenate([[0], np.cumsum(parts.value_lengths().to_numpy())])]), ids.flatten(), column.is_null())


def lists(lengths: np.ndarray, values: pa.Array, missing: pa.Array | None = None) -> pa.ListArray:
    """The values cut into lists of these lengths; NULL where one is missing."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values, mask=missing)


def token_names(definition: str) -> dict[int, str]:
    parts = json.loads(definition)
    return {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}


def _with_column(df: DataFrame, source: str, name: str, kind: DataType, converter: Callable, definition: str) -> DataFrame:
    """``df`` with a column made from ``source`` by what ``converter`` returns for the definition."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def apply(batches):
        change = converter(shared.value)
        for batch in pieces(batches, 256):
            yield pa.record_batch([*batch.columns, change(batch[source]).cast(to_arrow_type(kind))], names=[*batch.schema.names, name])

    return df.mapInArrow(apply, StructType([*df.schema.fields, StructField(name, kind)]))


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``ids``: the token ids of each whole ``text``, those of special tokens in it included.

    ``definition`` is the content of the tokenizer file.  NULL gives NULL, an empty
    text no ids.  Every row and every other column stays as it is; a column called
    ``ids`` is replaced.
    """
    return _with_column(documents.drop("ids"), "text", "ids", ArrayType(IntegerType()), lambda d: Encoder(d).encode_column, definition)


def decode_ids(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``decoded``: the tokens of each row's ``ids`` by name with spaces between them, as a tokenizer without a decoder gives them.

    NULL gives NULL.  A column called ``decoded`` is replaced.
    """
    def decoder(definition: str):
        known = token_names(definition)
        names = pa.array([known.get(k) for k in range(max(known) + 1)], pa.string())

        def decode(column: pa.ListArray) -> pa.Array:
            found = names.take(column.flatten())
            if found.null_count:
                raise KeyError("an id without a token")
            return pc.binary_join(lists(column.value_lengths().fill_null(0).to_numpy(), found, column.is_null()), " ")

        return decode

    return _with_column(documents.drop("decoded"), "ids", "decoded", StringType(), decoder, definition)


def encoded_digests(documents: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``documents(doc_id, text)``; a NULL text is empty."""
    coded = decode_ids(encode_texts(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), definition).drop("text"), definition)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


ship_by_value(__name__)
