"""Byte-level BPE encoding with Spark higher-order functions, plus decoding. Documents are never shuffled.

Spark map lookups are linear scans, so large lookup tables are stored as hash tables: arrays of small slots.
"""

import base64
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    arrow_udf,
    bit_get,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from sensorloom.llm.columns import nested_literal, let, whole_text
from sensorloom.llm.word_pattern import SPLIT_PATTERN
from sensorloom.scratch import materialize

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_DICTIONARY_WORDS = 2**19

_SHORT_WORD_BYTES = 32
_WORDS_PER_SLOT = 4
_NO_TOKEN = -1
_SPLIT_FILTER_BITS = 65_521


@dataclass(frozen=True)
class Vocabulary:
    """BPE token bytes ordered by rank. A token's rank is both its id and its merge priority."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if (
            len(self.ranks) < len(self.tokens)
            or sum(len(token) == 1 for token in self.tokens) < 256
        ):
            raise ValueError(
                "A vocabulary must hold every single byte, and no token twice."
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with a base64 token and its rank per line. Defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            tokens_by_rank = {
                int(rank): token
                for token, rank in map(bytes.split, filter(bytes.strip, rank_file))
            }
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError("The ranks must count up from 0 without gaps.")
        return cls(
            tuple(
                base64.b64decode(tokens_by_rank[rank])
                for rank in range(len(tokens_by_rank))
            ),
            pattern,
        )

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Mapping from each (left rank, right rank) pair to the rank of the merged token."""
        return {
            self._parts(token, rank): rank
            for rank, token in enumerate(self.tokens)
            if len(token) > 1
        }

    def _parts(self, token: bytes, rank: int) -> tuple[int, int]:
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            min_rank, pos = min(
                (self.ranks.get(a + b, rank), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(f"Token {rank} is not made of two earlier ones.")
            parts[pos : pos + 2] = [self.tokens[min_rank]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    dictionary_words: int = MAX_DICTIONARY_WORDS,
) -> DataFrame:
    """Tokenize the full text into ``token_ids``, without special tokens. Null or empty text gives an empty array.

    Up to ``dictionary_words`` of the corpus's most frequent words (at most 32 bytes each) are encoded once and sent
    to every task as a lookup dictionary. All other words are encoded inline with the same merge logic, so the
    dictionary size affects only performance.
    """
    num_slots = _next_power_of_two(dictionary_words // _WORDS_PER_SLOT)
    words = regexp_extract_all(whole_text(text), lit(vocabulary.pattern), 0)
    merger = _BpeMerger(vocabulary)
    # A single-row DataFrame keeps the multi-megabyte literal out of the plan strings that Spark prints and retains.
    rank_map_df = docs.sparkSession.sql("VALUES (0)").select(
        merger.rank_map.alias("ranks")
    )

    def encode_text(ranks: Column, dictionary: Column) -> Column:
        def encode_word(word: Column) -> Column:
            cached_ids = let(
                dictionary[_slot(word, num_slots)], partial(_lookup_token_ids, word)
            )
            return coalesce(cached_ids, merger.ids(word, ranks))

        return flatten(transform(words, encode_word))

    frequent_df = _frequent_words(
        docs.select(explode(words).alias("word")), dictionary_words
    )
    dictionary_df = _build_hash_table(
        _with_lookup(frequent_df, "ids", partial(merger.ids, col("word")), rank_map_df),
        num_slots,
    )
    return _with_lookup(docs, "token_ids", encode_text, rank_map_df, dictionary_df)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and out-of-vocabulary ids decode to empty bytes."""
    unknown_id = len(vocabulary.tokens)
    token_bytes = pa.array([*vocabulary.tokens, b""], pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets, ids = _flatten_ids(id_lists)
        decoded = token_bytes.take(np.minimum(ids, unknown_id))
        byte_offsets = np.frombuffer(decoded.buffers()[1], np.int32, len(ids) + 1)[
            offsets
        ]
        return pa.Array.from_buffers(
            pa.binary(),
            len(id_lists),
            [None, pa.py_buffer(byte_offsets), decoded.buffers()[2]],
        )

    return arrow_udf(decode_batch, "binary")(token_ids)


def pack_token_ids(token_ids: Column | str) -> Column:
    """Serialize token ids as little-endian uint32, the training shard format. A null id becomes 0xFFFFFFFF."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        offsets, ids = _flatten_ids(id_lists)
        return pa.Array.from_buffers(
            pa.binary(),
            len(id_lists),
            [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)],
        )

    return arrow_udf(pack_batch, "binary")(token_ids)


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum(
        [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
    )
    return offsets, id_lists.flatten().fill_null(-1).to_numpy().astype("<u4")


class _BpeMerger:
    """Encodes a word as token ids with a fold over its bytes that merges the lowest-rank adjacent pair at each step."""

    def __init__(self, vocabulary: Vocabulary):
        self._mask = _next_power_of_two(len(vocabulary.tokens)) - 1
        # The slot and left token uniquely identify the right token. A value's low 32 bits are reserved for a position.
        slots = [{} for _ in range(self._mask + 1)]
        for (left, right), rank in vocabulary.merges.items():
            slots[(left << 7 ^ right) & self._mask][left] = rank << 32
        string_keyed_slots = nested_literal(
            [slot or None for slot in slots], "array<map<string,long>>"
        )
        self.rank_map = string_keyed_slots.cast("array<map<int,long>>")
        self._byte_ids = nested_literal(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        self._seams = _WordSplitter(vocabulary)

    def ids(self, word: Column, ranks: Column) -> Column:
        """Encode ``word`` as token ids. ``ranks`` must evaluate to ``rank_map``."""
        characters = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        byte_ids = transform(
            characters, lambda character: self._byte_ids[F.ascii(character)]
        )

        def apply_merges(ids: Column) -> Column:
            short_word_ids = _fold_until_done(
                ids,
                ids,
                lambda word: _merge_first_pair(word, self._ranked_pairs(word, ranks)),
            )
            # Even a no-op step copies the array, so long words group their steps into rounds that can be skipped entirely.
            steps = sequence(lit(0), ceil(sqrt(least(size(ids), lit(self._mask)))))
            run_round = partial(
                _fold_until_done,
                steps,
                step=lambda word: _merge_all_pairs(
                    word, self._ranked_pairs(word, ranks)
                ),
            )
            return when(size(ids) <= _SHORT_WORD_BYTES, short_word_ids).otherwise(
                _fold_until_done(steps, ids, run_round)
            )

        def split_if_long(ids: Column) -> Column:
            return when(size(ids) <= _SHORT_WORD_BYTES, array(ids)).otherwise(
                self._seams.cut(ids)
            )

        return array_remove(
            flatten(transform(let(byte_ids, split_if_long), apply_merges)), _NO_TOKEN
        )

    def _ranked_pairs(self, ids: Column, ranks: Column) -> Column:
        """Pack each adjacent pair's merge rank and position into a long, or null if the pair cannot be merged."""

        def rank_pair(left: Column, pos: Column) -> Column:
            slot = (
                shiftleft(left, 7).bitwiseXOR(get(ids, pos + 1)).bitwiseAND(self._mask)
            )
            return ranks[slot][left].bitwiseOR(pos.cast("long"))

        return transform(ids, rank_pair)


class _WordSplitter:
    """Splits a word at positions that no token can span, so that each segment can be merged independently.

    A token spanning a position is either the two bytes around it, or contains them plus the previous or next byte.
    These n-grams are hashed into a bitset. A collision only hides a split point, which is slower but gives the same tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        bits = np.zeros(_next_power_of_two(_SPLIT_FILTER_BITS), bool)
        for token in vocabulary.tokens:
            ids = [_NO_TOKEN] * (len(token) == 2) + [
                vocabulary.ranks[bytes([byte])] for byte in token
            ]
            bits[list(map(self._hash, ids, ids[1:], ids[2:]))] = True
        self._bits = nested_literal(
            np.packbits(bits, bitorder="little").view("<i8").tolist(), "array<long>"
        )

    def cut(self, ids: Column) -> Column:
        """Split a word's byte-level token ids into an array of segments."""

        def is_split_point(pos: Column) -> Column:
            before, left, right, after = (
                get(ids, pos + offset).cast("long") for offset in range(-2, 2)
            )
            ngrams = (
                (lit(_NO_TOKEN), left, right),
                (before, left, right),
                (left, right, after),
            )
            return ~exists(
                array(*(self._hash(*ngram).cast("int") for ngram in ngrams)),
                self._is_marked,
            )

        def split_at(split_points: Column) -> Column:
            def get_segment(index: Column) -> Column:
                return transform(
                    sequence(split_points[index - 1], split_points[index] - 1),
                    lambda pos: ids[pos],
                )

            return transform(sequence(lit(1), size(split_points) - 1), get_segment)

        return let(F.filter(sequence(lit(0), size(ids)), is_split_point), split_at)

    def _is_marked(self, bit: Column) -> Column:
        """Check whether ``bit`` is set. Out-of-bounds n-grams hash to null, so both ends of a word are split points."""
        return bit_get(self._bits[shiftright(bit, 6)], bit.bitwiseAND(63)).eqNullSafe(1)

    @staticmethod
    def _hash[Number: (int, Column)](
        first: Number, second: Number, third: Number
    ) -> Number:
        return (((first + 1) * 1021 + second) * 1021 + third) % _SPLIT_FILTER_BITS


def _fold_until_done(
    steps: Column, ids: Column, step: Callable[[Column], Column]
) -> Column:
    """Apply ``step`` once per element of ``steps``, until it signals completion by prepending ``_NO_TOKEN``."""
    return aggregate(
        steps,
        ids,
        lambda word, _: when(word[0] == _NO_TOKEN, word).otherwise(step(word)),
    )


def _merge_first_pair(ids: Column, pairs: Column) -> Column:
    """Merge the leftmost pair with the lowest rank."""

    def merge_at(best_pair: Column, merge_pos: Column) -> Column:
        def replace_token(token_id: Column, pos: Column) -> Column:
            return (
                when(pos < merge_pos, token_id)
                .when(pos == merge_pos, _pair_rank(best_pair))
                .when(pos > merge_pos + 1, token_id)
            )

        return F.filter(transform(ids, replace_token), isnotnull)

    return _merge_or_finish(
        ids,
        pairs,
        lambda best_pair: let(
            best_pair.bitwiseAND(2**31 - 1).cast("int"), partial(merge_at, best_pair)
        ),
    )


def _merge_all_pairs(ids: Column, pairs: Column) -> Column:
    """Merge all pairs with the lowest rank, so a long word needs one step per distinct merge, not per occurrence.

    This is equivalent to merging them one at a time, because a token always ranks after its parts. Overlapping pairs
    are resolved left to right by running ``replace`` over a marker string, where M means merge and D means drop.
    """

    def apply_merge(ranked_pairs: Column, best_pair: Column) -> Column:
        match_mask = array_join(
            transform(
                ranked_pairs,
                lambda pair: when(_pair_rank(pair) == _pair_rank(best_pair), "x"),
            ),
            "",
            ".",
        )
        markers = split(
            replace(replace(match_mask, lit("xx"), lit("MD")), lit("x."), lit("MD")), ""
        )
        tokens = zip_with(
            ids,
            markers,
            lambda token_id, marker: when(marker == ".", token_id).when(
                marker == "M", _pair_rank(best_pair)
            ),
        )
        return F.filter(tokens, isnotnull)

    return let(
        pairs,
        lambda ranked_pairs: _merge_or_finish(
            ids, ranked_pairs, partial(apply_merge, ranked_pairs)
        ),
    )


def _merge_or_finish(
    ids: Column, pairs: Column, merge_func: Callable[[Column], Column]
) -> Column:
    finished_ids = concat(array(lit(_NO_TOKEN)), ids)
    return let(
        array_min(pairs),
        lambda best_pair: when(best_pair.isNull(), finished_ids).otherwise(
            merge_func(best_pair)
        ),
    )


def _pair_rank(pair: Column) -> Column:
    return shiftright(pair, 32).cast("int")


def _with_lookup(
    df: DataFrame, column_name: str, func: Callable[..., Column], *lookup_dfs: DataFrame
) -> DataFrame:
    """Add a column computed by applying ``func`` to the scalar value of each of ``lookup_dfs``.

    Lambdas cannot contain subqueries, but can reference columns. The optimizer inlines a column that is used only once.
    """
    subqueries = {
        f"_{uuid.uuid4().hex}": lookup_df.scalar() for lookup_df in lookup_dfs
    }

    def bind_args(body: Callable[..., Column], columns: list[str]) -> Column:
        return (
            let(
                col(columns[0]),
                lambda value: bind_args(partial(body, value), columns[1:]),
            )
            if columns
            else body()
        )

    return (
        df.withColumns(subqueries)
        .withColumn(column_name, bind_args(func, list(subqueries)))
        .drop(*subqueries)
    )


def _frequent_words(words_df: DataFrame, limit: int) -> DataFrame:
    """Return the repeated short words above the lowest count threshold that keeps at most ``limit`` of them.

    The histogram is safe to collect because N word occurrences have at most sqrt(2N) distinct counts.
    """
    counts_df = (
        words_df.filter(octet_length("word") <= _SHORT_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    repeated_df = materialize(counts_df.filter(col("count") > 1))
    histogram = (
        repeated_df.groupBy("count")
        .agg(count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, num_words = (column.to_numpy() for column in histogram.columns)
    return repeated_df.filter(
        col("count") > int(frequencies[np.cumsum(num_words) > limit].max(initial=0))
    )


def _next_power_of_two(minimum: int) -> int:
    return 2 ** max(minimum - 1, 0).bit_length()


def _slot(word: Column, num_slots: int) -> Column:
    return F.hash(word).bitwiseAND(num_slots - 1)


def _build_hash_table(entries_df: DataFrame, num_slots: int) -> DataFrame:
    """Build an array of slots, each with its most frequent ``word``, its ``ids``, and the rest serialized in ``others``.

    A map per slot would use twice the memory. The delimiters are the bytes FF and FE, which never occur in UTF-8.
    """
    hashed_df = entries_df.select(
        _slot(col("word"), num_slots).alias("id"),
        struct("count", "word", "ids").alias("entry"),
    )
    all_slots_df = hashed_df.unionByName(
        entries_df.sparkSession.range(num_slots), allowMissingColumns=True
    )
    grouped_df = all_slots_df.groupBy("id").agg(
        sort_array(collect_list("entry"), asc=False).alias("entries")
    )

    def serialize_entry(entry: Column, index: Column) -> Column:
        return when(
            index > 0,
            concat(
                _entry_prefix(entry.word),
                array_join(entry.ids.cast("array<string>"), ","),
            ),
        )

    first = get("entries", 0)
    others = array_join(transform("entries", serialize_entry), "")
    slot = struct(
        first.word.alias("word"), first.ids.alias("ids"), others.alias("others")
    ).alias("slot")
    return grouped_df.select(sort_array(collect_list(struct("id", slot)))["slot"])


def _lookup_token_ids(word: Column, slot: Column) -> Column:
    """Look up the token ids of ``word`` in a dictionary slot, returning null on a miss."""
    after_prefix = call_function(
        "substring_index", slot.others, _entry_prefix(word), lit(-1)
    )
    serialized_ids = call_function(
        "substring_index", after_prefix, _raw_byte("FF"), lit(1)
    )
    overflow_ids = let(
        serialized_ids, lambda ids: when(ids != "", split(ids, ",").cast("array<int>"))
    )
    return when(slot.word == word, slot.ids).otherwise(overflow_ids)


def _entry_prefix(word: Column) -> Column:
    return concat(_raw_byte("FF"), word, _raw_byte("FE"))


def _raw_byte(hex_digits: str) -> Column:
    return unhex(lit(hex_digits)).cast("string")
