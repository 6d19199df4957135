"""Encode texts to the token ids of a word-level BPE vocabulary, and decode them.

Merging a word pair by pair is slow and rarely needed.  Each new word is first cut
greedily into the longest tokens.  That cut is the true encoding exactly if every
pair of neighbours is compatible: no merge across their border would have come
before the merges that formed them.  One vectorised pass tests all pairs of all new
words; only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedweave.llm.textbytes import WHITE, SpanHashes, limit_batches, return_memory, runs, slices, spans, text_bytes
from feedweave.sources.tables import read_table

NEVER = 1 << 40
#: What the store of known words may take in a Python worker before it starts anew.
KEPT_BYTES = 16 << 20
DECODED_ROWS = 500
LONG_WORD = 500
#: Byte-level vocabularies write each byte as one character below this code point.
LETTERS = 0x200
WORD_END = LETTERS


class Ragged:
    """Lists of numbers in one array: `values`, the list (`rows`) that each belongs to, and where lists start."""

    def __init__(self, rows: np.ndarray | None = None, values: np.ndarray | None = None, count: int = 0):
        self.rows = np.zeros(0, np.int64) if rows is None else rows
        self.values = np.zeros(0, np.int64) if values is None else values
        self.count = count
        self.lengths = np.bincount(self.rows, minlength=count)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def grouped(cls, rows: np.ndarray, values: np.ndarray, count: int) -> Ragged:
        """From values in any order of lists, but in order within each."""
        order = np.argsort(rows, kind="stable")
        return cls(rows[order], values[order], count)

    def take(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of some lists one after another, and the lists' lengths."""
        lengths = self.lengths[lists]
        return self.values[spans(self.starts[lists], lengths)], lengths

    def extended(self, values: np.ndarray) -> Ragged:
        """With one more list for each value."""
        rows = np.r_[self.rows, self.count + np.arange(len(values))]
        return Ragged(rows, np.r_[self.values, values], self.count + len(values))


class Known:
    """Token ids of the words met so far, found by the words' 64-bit hashes."""

    def __init__(self):
        self.keys, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.values = np.zeros(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(a.nbytes for a in (self.keys, self.starts, self.lengths, self.values))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        inside = np.minimum(at, max(0, len(self.keys) - 1))
        return at, self.keys[inside] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def add(self, keys: np.ndarray, codes: Ragged) -> None:
        """Keep new words; the keys ascend."""
        at, _ = self.find(keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, codes.starts + len(self.values))
        self.lengths = np.insert(self.lengths, at, codes.lengths)
        self.values = np.r_[self.values, codes.values.astype(np.int32)]

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words at some places one after another, and how many each has."""
        lengths = self.lengths[at].astype(np.int64)
        return self.values[spans(self.starts[at], lengths)], lengths


class Vocabulary:
    """The tokens and merges of a `tokenizers` file whose model is BPE with a word-end suffix and no decoder."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"] or model.get("continuing_subword_prefix"):
            raise ValueError("the file must hold a BPE model with a word-end suffix and no decoder")
        self.suffix, self.ids = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([self.ids[p[i]] for p in pairs], np.int64) for i in (0, 1))
        made = np.array([self.ids["".join(p)] for p in pairs], np.int64)
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.rank = np.full(self.size, -1, np.int64)
        self.made = made
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        order = np.arange(len(pairs))
        self.rank[made], self.left[made], self.right[made] = order, left, right
        keys = left * self.size + right
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.key_ranks = keys[by_key], order[by_key]
        # A token that merging would never build can't be proposed.
        whole = self.compatible(left, right, order) & (self.rank[made] == order)
        real = np.ones(self.size, bool)
        for ok, a, b, m in zip(whole.tolist(), left.tolist(), right.tolist(), made.tolist(), strict=True):
            real[m] = ok and real[a] and real[b]
        self.plain, self.final = self._letters()
        self.edges, self.children, self.token_at = self._tree([(t, i) for t, i in self.ids.items() if real[i]])
        self.known = Known()
        # The library only normalises and splits; the same vocabulary in its model would take as much memory again.
        self.library = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))

    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of single characters, inside a word and at its end."""
        plain, final = np.full(LETTERS, -1, np.int64), np.full(LETTERS, -1, np.int64)
        for token, i in self.ids.items():
            if len(token) == 1:
                plain[ord(token)] = i
            elif token[1:] == self.suffix:
                final[ord(token[0])] = i
        return plain, final

    def _tree(self, tokens: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefix tree of the tokens: sorted keys of its edges, the node each leads to, and the token at each node."""
        nodes: dict[int, int] = {}
        at = [-1]
        for token, i in tokens:
            node = 0
            letters = [*map(ord, token.removesuffix(self.suffix))] + [WORD_END] * token.endswith(self.suffix)
            for letter in letters:
                if (key := node * (LETTERS + 1) + letter) not in nodes:
                    nodes[key] = len(at)
                    at.append(-1)
                node = nodes[key]
            at[node] = i
        keys, children = np.fromiter(nodes, np.int64, len(nodes)), np.fromiter(nodes.values(), np.int64, len(nodes))
        order = np.argsort(keys)
        return keys[order], children[order], np.array(at, np.int64)

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and result of each merge, for words merged one by one."""
        pairs = zip((self.keys // self.size).tolist(), (self.keys % self.size).tolist(), strict=True)
        return dict(zip(pairs, zip(self.key_ranks.tolist(), self.made[self.key_ranks].tolist(), strict=True), strict=True))

    @cached_property
    def strings(self) -> pa.Array:
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        return pa.array([names.get(i, "") for i in range(self.size)], pa.large_string())

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens a and b stay apart if they stand side by side, up to the merge of rank `before`.

        Both are taken apart again, latest merge first (of equal ones the right, as
        merging goes from left to right).  At each step the two tokens at the border
        must not have a merge that would have come before the one just undone.
        """
        a, b, limit = a.copy(), b.copy(), np.broadcast_to(before, a.shape).copy()
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            bad = self.pair_rank(x, y) < limit[open_]
            fine[open_[bad]] = False
            rx, ry = self.rank[x], self.rank[y]
            go = ~bad & ((rx >= 0) | (ry >= 0))
            open_, x, y, rx, ry = open_[go], x[go], y[go], rx[go], ry[go]
            later = ry >= rx
            a[open_] = np.where(later, x, self.right[x])
            b[open_] = np.where(later, self.left[y], y)
            limit[open_] = np.where(later, ry + 1, rx)
        return fine

    def step(self, node: np.ndarray, letter: np.ndarray | int) -> np.ndarray:
        """The node below in the prefix tree, or -1."""
        keys = node * (LETTERS + 1) + letter
        at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
        return np.where(self.edges[at] == keys, self.children[at], -1)

    def propose(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> Ragged:
        """Cut words into the longest tokens from left to right, all words at once."""
        word, at = np.arange(len(start)), start.copy()
        found_word, found = [], []
        while len(word):
            token, stop = np.full(len(word), -1), at.copy()
            walker, node, here = np.arange(len(word)), np.zeros(len(word), np.int64), at.copy()
            while len(walker):
                node = self.step(node, letters[here])
                ok = node >= 0
                walker, node, here = walker[ok], node[ok], here[ok] + 1
                last = here == end[word[walker]]
                below = np.where(last, self.step(node, WORD_END), node)
                made = np.where(below >= 0, self.token_at[below], -1)
                hit = made >= 0
                token[walker[hit]], stop[walker[hit]] = made[hit], here[hit]
                walker, node, here = walker[~last], node[~last], here[~last]
            found_word.append(word)
            found.append(token)
            more = stop < end[word]
            word, at = word[more], stop[more]
        return Ragged.grouped(np.concatenate(found_word), np.concatenate(found), len(start))

    def merge_all(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> Ragged:
        """Merge many words side by side: each round applies the next merge of every word."""
        lengths = end - start
        word = np.repeat(np.arange(len(start)), lengths)
        tokens = self.plain[letters[spans(start, lengths)]]
        last = np.cumsum(lengths) - 1
        tokens[last] = self.final[letters[end - 1]]
        rank = self._ranks(tokens, word, np.arange(len(tokens)))
        done_word, done = [], []
        while len(tokens):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = best == NEVER
            done_word.append(word[over])
            done.append(tokens[over])
            hit = (rank == best) & ~over
            # Of overlapping equal pairs, as in `aaa`, every second one merges.
            begun = np.flatnonzero(hit & ~np.r_[False, hit[:-1]])
            at = np.flatnonzero(hit)
            at = at[(at - begun[np.searchsorted(begun, at, side="right") - 1]) % 2 == 0] if len(at) else at
            tokens[at] = self.made[rank[at]]
            stay = ~over
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            tokens, word, rank = tokens[stay], word[stay], rank[stay]
            changed = place[at]
            changed = np.r_[changed, changed[changed > 0] - 1]
            rank[changed] = self._ranks(tokens, word, changed)
        return Ragged.grouped(np.concatenate(done_word or [word]), np.concatenate(done or [tokens]), len(start))

    def _ranks(self, tokens: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the merge of each token and the next one in its word."""
        out = np.full(len(at), NEVER)
        pairs = np.flatnonzero(at + 1 < len(tokens))
        pairs = pairs[word[at[pairs]] == word[at[pairs] + 1]]
        out[pairs] = self.pair_rank(tokens[at[pairs]], tokens[at[pairs] + 1])
        return out

    def merge(self, word: str) -> list[int]:
        """Merge one long word pair by pair: always the pair of lowest rank, the leftmost of equal ones."""
        tokens: list[int | None] = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]
        after, before = [*range(1, len(tokens)), -1], [-1, *range(len(tokens) - 1)]
        found = self.merges.get
        heap = [(*m, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)) if (m := found((a, b)))]
        heapq.heapify(heap)
        while heap:
            _, made, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or tokens[i] != a or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q >= 0 and (m := found((tokens[p], tokens[q]))):
                    heapq.heappush(heap, (*m, p, tokens[p], tokens[q]))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[str]) -> Ragged:
        """Token ids of words that are already normalised and split."""
        end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        start = np.r_[0, end[:-1]] if len(end) else end
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        cuts = self.propose(letters, start, end) if words else Ragged()
        inside = np.flatnonzero(cuts.rows[:-1] == cuts.rows[1:])
        wrong = np.zeros(len(words), bool)
        wrong[cuts.rows[inside[~self.compatible(cuts.values[inside], cuts.values[inside + 1])]]] = True
        wrong = np.flatnonzero(wrong)
        long = end[wrong] - start[wrong] > LONG_WORD
        short, long = wrong[~long], wrong[long].tolist()
        mended = self.merge_all(letters, start[short], end[short])
        single = [self.merge(words[i]) for i in long]
        keep = np.ones(len(words), bool)
        keep[wrong] = False
        keep = keep[cuts.rows]
        return Ragged.grouped(
            np.concatenate([cuts.rows[keep], short[mended.rows], np.repeat(np.array(long, np.int64), [*map(len, single)])]),
            np.concatenate([cuts.values[keep], mended.values, np.array([t for x in single for t in x], np.int64)]),
            len(words),
        )

    def encode_chunks(self, texts: list[str]) -> Ragged:
        """Token ids of runs of text between white space.

        Chunks without special tokens or further white space are normalised and split
        in one call; the spaces between them tell which piece belongs to which.
        """
        together = " ".join(texts)
        special = [s for s in self.special if s in together]
        odd = [i for i, t in enumerate(texts) if len(t.split()) != 1 or (special and any(s in t for s in special))]
        normal = self.library.normalizer.normalize_str if self.library.normalizer else str
        split, numbers = self.library.pre_tokenizer.pre_tokenize_str, {}
        plain = np.setdiff1d(np.arange(len(texts)), np.array(odd, np.int64))
        line = normal(" ".join(texts[i] for i in plain.tolist()))
        pieces = split(line)
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        owner = plain[np.searchsorted(spaces, np.fromiter((p[1][0] for p in pieces), np.int64, len(pieces)))] if pieces else plain[:0]
        words = [numbers.setdefault(p[0], len(numbers)) for p in pieces]
        extra_owner, extra = [], []
        between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)")
        for i in odd:
            for piece in filter(None, between.split(texts[i])):
                found = [-1 - self.special[piece]] if piece in self.special else [numbers.setdefault(w, len(numbers)) for w, _ in split(normal(piece))]
                extra += found
                extra_owner += [i] * len(found)
        codes = self.encode_words(list(numbers))
        whole = Ragged.grouped(np.r_[owner, np.array(extra_owner, np.int64)], np.array(words + extra, np.int64), len(texts))
        special = whole.values < 0
        table = codes.extended(-1 - whole.values[special])
        at = np.where(special, codes.count + np.cumsum(special) - 1, whole.values)
        tokens, lengths = table.take(at)
        return Ragged(np.repeat(whole.rows, lengths), tokens, len(texts))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; none for a null or empty one."""
        data, offsets = text_bytes(texts)
        start, end = runs(~WHITE[data], offsets)
        keys, first, word = np.unique(SpanHashes(data).of(start, end), return_index=True, return_inverse=True)
        if self.known.nbytes > KEPT_BYTES:
            self.known = Known()
        new = np.flatnonzero(~self.known.find(keys)[1])
        if len(new):
            buffer = data.tobytes()
            places = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self.known.add(keys[new], self.encode_chunks([buffer[a:b].decode() for a, b in places]))
        tokens, lengths = self.known.take(self.known.find(keys)[0][word])
        before = np.r_[0, np.cumsum(lengths)][np.searchsorted(start, offsets)]
        return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(tokens, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Tokens of each list joined by a space, special ones included."""
        ids = ids.cast(pa.large_list(pa.int32()))
        flat = self.strings.take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, flat), pa.scalar(" ", pa.large_string())).cast(pa.string())


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(shared: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast file, built once per Python worker."""
    name, definition = shared.value
    if name not in _loaded:
        _loaded[name] = Vocabulary(definition)
        return_memory()
    return _loaded[name]


class Tokens:
    """Encodes and decodes by one tokenizer file, read by the driver and broadcast (a few MB, whatever the corpus)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        limit_batches(spark)
        self.shared = spark.sparkContext.broadcast((f"{path}:{hash(definition)}", definition))

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """The rows with token `ids` in place of `text`, as the library gives them without added special tokens.

        With `decoded`, each row also has the text that its ids stand for.  Other columns
        of these names are replaced.  Rows leave in small batches, however long the texts.
        """
        shared, types = self.shared, {"ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
        own = [c for c in docs.columns if c not in ("text", *types)]

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = _vocabulary(shared)
            for batch in batches:
                for rows in slices(batch, "text"):
                    ids = words.encode(rows.column("text"))
                    made = [ids, words.decode(ids)] if decoded else [ids]
                    yield pa.RecordBatch.from_arrays([*map(rows.column, own), *made], names=[*own, *types])
            words.known = Known()
            return_memory()

        schema = docs.select(*own, *[F.lit(None).cast(t).alias(c) for c, t in types.items()]).schema
        return docs.select(*own, "text").mapInArrow(encoded, schema)

    def decode(self, ids: str | Column) -> Column:
        """Text of a column of token ids, special tokens included."""
        shared = self.shared

        @F.arrow_udf("string")
        def of(lists: pa.Array) -> pa.Array:
            words = _vocabulary(shared)
            return pa.concat_arrays([words.decode(lists.slice(i, DECODED_ROWS)) for i in range(0, max(1, len(lists)), DECODED_ROWS)])

        return of(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded) of each document's whole text; a null text has no ids and decodes to an empty one."""
    return Tokens(docs.sparkSession, path).encode(docs.select("doc_id", "text"), decoded=True)


def document_tokens(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document with a word BPE; digests of ids and text per document."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
