import pyarrow as pa
import pyarrow.compute as pc

from tests.llm.corpus import to_string_array
from viewtally.llm.word_cache import WordCache


def check_and_get_misses(cache: WordCache, words: list[str]) -> list[str]:
    """Assert that each word maps to the correct value, and return the cache misses."""
    misses = []

    def reverse_words(uncached_words: pa.Array) -> pa.Array:
        misses.extend(uncached_words.to_pylist())
        return pc.utf8_reverse(uncached_words)

    assert cache.look_up(to_string_array(words), reverse_words).to_pylist() == [
        word[::-1].encode() for word in words
    ]
    return misses


def test_word_is_computed_once_regardless_of_adjacent_words():
    cache = WordCache()
    words = ["", "a", "a\x00", "é中", "12345678", "123456789", "long" * 100]
    assert check_and_get_misses(cache, []) == []
    assert check_and_get_misses(cache, words) == words
    assert check_and_get_misses(cache, ["b", *words[::-1], "c"]) == ["b", "c"]


def test_returns_correct_values_on_hash_collision():
    cache = WordCache()
    words = [f"{'x' * 10}{i:03}{'x' * 40}" for i in range(100)]
    assert check_and_get_misses(cache, words) == words
    for _ in range(3):
        assert len(check_and_get_misses(cache, words)) in (98, 99)
