"""Cache token ids per word, for tokenizers that encode each word independently of its context."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmeter.llm.arrays import from_lists, offsets_of, to_lists

MAX_CACHED_WORD_BYTES = 128

type Packer = Callable[[Sequence[bytes]], Iterable[bytes]]


class WordCache:
    """A token id cache for roughly ``capacity`` short words. Long words are not cached, to keep memory bounded."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._packed: dict[bytes, bytes] = {}

    def __len__(self) -> int:
        return len(self._packed)

    def ids(
        self, texts: pa.ListArray, pack_fn: Packer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for texts split into words. ``pack_fn`` encodes cache misses as packed int32."""
        words = texts.flatten().cast(pa.binary()).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._packed.get, unique_words)), object)
        is_miss = np.equal(packed_ids, None)
        packed_ids[is_miss] = np.array(list(pack_fn(unique_words[is_miss])), object)
        should_cache = is_miss & (
            pc.binary_length(words.dictionary).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        self._remember(unique_words[should_cache], packed_ids[should_cache])
        ids = to_lists(
            np.frombuffer(b"".join(packed_ids), np.int32),
            offsets_of(list(map(len, packed_ids))) // 4,
        )
        values, offsets = from_lists(ids.take(words.indices))
        return values, offsets[offsets_of(texts.value_lengths().to_numpy())]

    def _remember(self, words: np.ndarray, packed_ids: np.ndarray) -> None:
        if len(self) > self.capacity:
            # Evict the newest entries (LIFO), since frequent words tend to be cached first.
            for _ in range(len(self) - self.capacity * 3 // 4):
                self._packed.popitem()
        self._packed.update(zip(words, packed_ids, strict=True))
