"""Exact set membership as a column expression, from a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the other keys of the universe that the first lets through,
the third the listed keys that the second lets through, and so on until a filter makes no mistake (Larisch et al.,
"CRLite", 2017). For every key of that universe the answer is then exact, at a few bytes per listed key however long
the keys are. Only built-in functions are used, to build the filters as well as to ask them.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.operators.scaling import materialise

MAX_FILTER_BYTES = 64 * 2**20
MAX_ERROR_RATE = 1 / 32

_WORD_BITS = 64
_WORDS_PER_ROW = 4_096


@dataclass(frozen=True)
class BloomFilter:
    words: list[int]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """The filter of ``count`` rows of ``key``. Its size is checked before anything is fetched."""
        probes = math.ceil(-math.log2(error_rate))
        size = math.ceil(count * probes / math.log(2) / _WORD_BITS)
        if size * _WORD_BITS > 8 * MAX_FILTER_BYTES:
            raise ValueError(
                f"a filter of {count} keys would take more than {MAX_FILTER_BYTES} bytes"
            )
        bloom = cls([0] * size, probes, seed)

        word, bit = bloom._place(F.col("key"), F.col("probe"))
        probed = keys.select("key", F.explode(bloom._probes()).alias("probe"))
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        words = probed.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
        entries = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
        for _, filled in (
            words.groupBy(F.expr(f"word div {_WORDS_PER_ROW}")).agg(entries).collect()
        ):
            for number, bits in filled.items():
                bloom.words[number] = bits
        return bloom

    def may_hold(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_set(probe: Column) -> Column:
            word, bit = self._place(key, probe)
            return F.getbit(words[word], bit) == 1

        return F.forall(self._probes(), is_set)

    def _probes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.probes))

    def _place(self, key: Column, probe: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(F.lit(self.seed), probe, key)
        word = F.shiftrightunsigned(hashed, int(math.log2(_WORD_BITS))) % len(
            self.words
        )
        return word.cast("int"), hashed.bitwiseAND(_WORD_BITS - 1).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomFilter]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> "BloomCascade":
        """The cascade that tells ``listed`` from the rest of ``universe``. Both have a ``key`` that may repeat.

        The universe is read twice and never shuffled: once to size the first filter so that it lets through no more
        keys than it holds, and once to find those keys.
        """
        inside = listed = materialise(listed.select("key").distinct())
        outside = universe.select("key")
        outside_count = universe.agg(F.approx_count_distinct("key")).first()[0]
        levels = []
        while count := inside.count():
            error_rate = min(count / max(outside_count, 1), MAX_ERROR_RATE)
            level = BloomFilter.of(inside, count, error_rate, seed=len(levels))
            let_through = outside.filter(level.may_hold(F.col("key")))
            mistakes = (
                let_through
                if levels
                else let_through.distinct().join(listed, "key", "left_anti")
            )
            levels.append(level)
            inside, outside, outside_count = materialise(mistakes), inside, count
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed. For any other key the answer may be a false yes."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.may_hold(key) & ~answer
        return answer
