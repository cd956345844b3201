"""Token counts by a finite-state transducer, without building the tokens.

The byte-pair vocabulary is compiled, as far as texts need it, into a
deterministic transducer over bytes.  A state stands for everything that can
still matter about the bytes read so far: each place where a token may have
begun, the token before it, and how the count there differs from the count
now.  A transition carries the number of tokens that its byte adds, which is
negative where the byte joins tokens that stood apart.  This works because a
sequence of tokens is the encoding of its text exactly if each neighbouring
pair is the encoding of its own text.

Words end in the start state.  So the state map of any run of whole words is a
single entry, from start to start with a count, and maps compose by addition:
texts are cut into such runs, and equal words share one run through the states.

Special strings inside a text count as one token, as is the library's default.
Null texts count as empty.
"""

from __future__ import annotations

import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.byte_pairs import SPLIT_PATTERN, merge_word, pieces_of_text, vocabulary_path
from panelwright.llm.common import per_batch, read_table, text_or_empty
from panelwright.shipping import ship_by_value

ship_by_value(__name__)

TOKEN_LIMIT = 1024
#: States and word counts that a task holds before it starts afresh.
MOST_STATES = 1_000_000
MOST_WORDS = 1_000_000
#: Longer words pass through the states each time, without being remembered.
WORD_CHARS = 40


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable
    Latin-1 characters for themselves, the others moved up from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(moved)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Ranks of all pieces, in merge order, and the special strings of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    of = _printable_bytes()
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    ranks = {bytes([b]): i for i, b in enumerate(range(256))}
    for left, right in merges:
        ranks.setdefault(bytes(of[c] for c in left + right), len(ranks))
    return ranks, [token["content"] for token in content["added_tokens"]]


class CountingTransducer:
    """States and transitions, compiled on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.starts = {piece[:n] for piece in ranks for n in range(1, len(piece) + 1)}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = {((b"", b"", 0),): 0}
        self.inside = list(self.states)
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > 4 * MOST_STATES:
                self.pairs.clear()
            parts = [self.ranks[x] for x in key if x]
            self.pairs[key] = _merged(left + right, self.ranks) == parts
        return self.pairs[key]

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state and the tokens it adds."""
        read, last, count = [], b"", 0
        for begun, before, behind in self.inside[state]:
            piece = begun + bytes([byte])
            if piece in self.starts:
                read.append((piece, before, behind))
                if piece in self.ranks and self.neighbours(before, piece):
                    last, count = piece, behind + 1
        after = (*((piece, before, behind - count) for piece, before, behind in read), (b"", last, 0))
        if after not in self.states:
            self.states[after] = len(self.inside)
            self.inside.append(after)
            self.steps.append({})
        self.steps[state][byte] = found = self.states[after], count
        return found

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self.inside) > MOST_STATES:
            self.reset()
        state = total = 0
        for byte in word:
            found = self.steps[state].get(byte)
            state, added = found if found is not None else self.step(state, byte)
            total += added
        return total


def _merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges from single bytes on, also for words that are a piece themselves."""
    whole = ranks.get(word)
    if whole is None or len(word) < 2:
        return merge_word(word, ranks)
    parts = [bytes([b]) for b in word]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class _Counter(dict):
    """Counts of what follows a space, filled as pieces come up."""

    def __init__(self, ranks: dict[bytes, int], special: list[str]):
        super().__init__()
        self.machine, self.split = CountingTransducer(ranks), regex.compile(SPLIT_PATTERN)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def run(self, piece: str) -> int:
        return sum(self.machine.count(word.encode("utf-8", "replace")) for word in self.split.findall(piece))

    def __missing__(self, piece: str) -> int:
        n = self.run(" " + piece)
        if len(piece) <= WORD_CHARS:
            self[piece] = n
        return n

    def text(self, text: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            head, *rest = pieces_of_text(part)
            total += self.run(head) + sum(map(self.__getitem__, rest))
        return total


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens`` of each text; an existing column of that name is replaced."""
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def start():
        counter = _Counter(*shared.value)

        def work(batch):
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array([counter.text(t or "") for t in texts], pa.int64())], [*batch.schema.names, "n_tokens"])

        return work

    return docs.mapInArrow(per_batch(start), docs.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    return count_tokens(docs, vocabulary or vocabulary_path("byte_bpe_50k.json")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
