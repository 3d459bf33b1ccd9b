"""Distributed training and scoring for a trigram language model stored in Elias-Fano tries.

The model uses interpolated absolute discounting. For a context seen ``n`` times with ``k`` distinct
successors, ``P(w | context) = (count - discount) / (n + strength) + backoff * P(w | shorter)``,
where ``backoff = (strength + discount * k) / (n + strength)``. Unigrams use add-one smoothing, and
no n-grams are pruned. The discounted probability and backoff weight are each quantized to one byte
and stored alongside a trie. Its levels are the last context word, the preceding word (0 for a
bigram) and the successor.

The model grows with the corpus, so it is sharded by order and context, and the distinct n-grams of
the input are shuffled to the shards. To limit skew, hot contexts are salted by successor across
several shards.

Null text is treated as empty and contains only the end token. Rows with a null ID are dropped and
the rest are deduplicated by ID. Other columns are not read. Empty input gives empty output, and a
model trained on an empty corpus scores every text as 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.epoch import LONG_MAX
from shopsignal.llm import packets
from shopsignal.llm.array_files import load_arrays, create_empty_dir, write_arrays
from shopsignal.llm.corpus import select_document_texts
from shopsignal.llm.elias_fano import build_trie, walk_trie
from shopsignal.llm.packets import BLOCK_BYTES, PACKETS
from shopsignal.llm.runtime import bucketed_tables, scratch_tables, ship_library, store
from shopsignal.llm.text import distinct_rows, counts_to_offsets, run_offsets, mix64
from shopsignal.llm.vocabulary import TokenBlock, Vocabulary
from shopsignal.sources.folders import Folder

ORDERS = (2, 3)

# Number of sequential scoring batches (waves). Each frees its scratch space before the next starts.
SCORING_WAVES = 2

# Codebook for one-byte probabilities. Resolution is finest near 1; the last code means "absent".
ABSENT = 255
LOWEST_LOG10 = -14.0
PROBABILITIES = np.append(10 ** (LOWEST_LOG10 * np.linspace(0, 1, ABSENT) ** 2), 0.0)

# Hot contexts are salted so that each split (lane) holds about 1 / LANES_PER_SHARD of a shard's
# tokens.
LANES_PER_SHARD = 4

# Batch size for looking up all n-grams in a shard. Keeps memory use below that of building it.
LOOKUP_ROWS = 1 << 16

SCORES = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a shared folder, with ``shards`` files per order.

    ``tokens`` is the total number of training tokens and ``words`` is the vocabulary size.
    """

    folder: str
    shards: int
    word_shards: int
    tokens: int
    words: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        discount: float = 0.9,
        strength: float = 10.0,
        scores_to: str | None = None,
    ) -> "NgramModel":
        """Train on all ``(doc_id, text)`` rows and write the model to a new folder.

        If ``scores_to`` is set, also write the equivalent of ``score(docs)`` there as a new Parquet
        table partitioned by ``wave``. This is much cheaper than scoring separately, because the
        documents' n-grams have already been shuffled to the shards.
        """
        if not 0 < discount < 1 or strength < 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength be 0 or more"
            )
        spark = docs.sparkSession
        texts = select_document_texts(docs)
        ship_library(spark)
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        folder = create_empty_dir(spark, folder)
        num_shards = packets.bucket_count(docs, total_bytes, 3 * BLOCK_BYTES // 2)
        vocabulary = Vocabulary(
            folder, packets.bucket_count(docs, total_bytes, 8 * BLOCK_BYTES)
        )
        with scratch_tables(spark) as persist, bucketed_tables(
            spark, "bucket"
        ) as persist_blocks:
            blocks, blocks_by_id = vocabulary.learn(texts, persist_blocks)
            sizes = [num_shards, vocabulary.shards, *vocabulary.sizes(spark)]
            model = cls(folder, *sizes)
            shuffle = (
                packets.RequestReplyShuffle(blocks.count(), num_shards)
                if scores_to
                else None
            )
            replies = []
            for order in reversed(ORDERS):
                model._find_hot_contexts(blocks, order, discount, strength)
                replies.append(
                    persist(
                        model._write_shards(blocks, order, discount, strength, shuffle)
                    )
                )
            if shuffle:
                replies_df = reduce(DataFrame.union, replies)
                for wave_id, wave in enumerate(_wave_filters("bucket")):
                    scores = model._add_up(
                        blocks_by_id.filter(wave), replies_df.filter(wave), shuffle
                    )
                    store(scores, f"{scores_to}/wave={wave_id}")
        write_arrays(f"{folder}/model.arrow", {"sizes": np.array(sizes)})
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        folder = Folder(spark, folder).uri()
        return cls(folder, *load_arrays(f"{folder}/model.arrow")["sizes"].tolist())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's total and in-vocabulary token counts and two log10 probabilities.

        ``score`` uses the full model, while ``unigram_score`` uses only unigram probabilities.
        """
        texts = select_document_texts(docs)
        wave_scores = [
            self._score_wave(texts.filter(wave)) for wave in _wave_filters("doc_id")
        ]
        return reduce(DataFrame.union, wave_scores)

    def _score_wave(self, texts: DataFrame) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _iter_token_blocks(batches):
                offset = 0
                for order in ORDERS:
                    rows, _ = self._ngrams(block, order)
                    yield from shuffle.ask(block_id, *rows, after=offset).to_batches()
                    offset += len(rows[0])

        def handle_requests(
            shard_id: int, *columns: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            ngrams, inverse = distinct_rows(columns)
            discounted, backoffs = self._look_up(shard_id, ngrams)
            return discounted[inverse], backoffs[inverse]

        with bucketed_tables(texts.sparkSession, "bucket") as persist:
            blocks, blocks_by_id = Vocabulary(self.folder, self.word_shards).encode(
                texts, persist
            )
            shuffle = packets.RequestReplyShuffle(
                blocks.count(), len(ORDERS) * self.shards
            )
            replies = shuffle.replies(
                blocks.mapInArrow(build_requests, PACKETS), handle_requests
            )
            return store(self._add_up(blocks_by_id, replies, shuffle))

    def _look_up(
        self, shard_id: int, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quantized discounted probabilities and backoffs for sorted, distinct n-grams."""
        shard = load_arrays(self._file(shard_id))
        order = ORDERS[shard_id // self.shards]
        _, context_nodes, successor_nodes = walk_trie(shard, ngrams)
        discounted = shard["shares"][successor_nodes]
        backoffs = shard["backoffs"][context_nodes]
        # A hot context still has a backoff weight even if none of its successors are in this shard.
        missing = np.flatnonzero(context_nodes < 0)
        backoffs[missing] = self._of_hot(
            order, _hash_contexts(ngrams[:, missing]), "backoffs"
        )
        return discounted, backoffs

    def _add_up(
        self,
        blocks: DataFrame,
        replies: DataFrame,
        shuffle: packets.RequestReplyShuffle,
    ) -> DataFrame:
        """Aggregate the shard replies for all orders into one ``SCORES`` row per document."""

        def score_block(block_table: pa.Table, replies: pa.Table) -> pa.Table:
            block = TokenBlock.of(block_table["packet"][0])
            discounted, backoffs = shuffle.read(replies)
            counts, offset = block.counts[block.tokens], 0
            probs = unigram_probs = (counts + 1) / (self.tokens + self.words + 1)
            for order in ORDERS:
                rows, inverse = self._ngrams(block, order)
                idx = offset + inverse
                offset = offset + len(rows[0])
                probs = (
                    PROBABILITIES[discounted[idx]]
                    + PROBABILITIES[backoffs[idx]] * probs
                )
            starts = counts_to_offsets(block.lengths)[:-1]
            terms = (
                np.sign(counts),
                np.log10(unigram_probs),
                np.log10(np.minimum(probs, 1)),
            )
            sums = [np.add.reduceat(term, starts) for term in terms]
            names = ["doc_id", "n_tokens", "n_known", "unigram_score", "score"]
            return pa.table([block.doc_ids, block.lengths, *sums], names)

        cogrouped = blocks.groupBy("bucket").cogroup(replies.groupBy("bucket"))
        return cogrouped.applyInArrow(score_block, SCORES)

    def _find_hot_contexts(
        self, blocks: DataFrame, order: int, discount: float, strength: float
    ) -> None:
        """Write totals for contexts seen at least ``_lane_size`` times (at most a few per shard)."""

        def aggregate_contexts(group: pa.Table) -> pa.Table:
            ngrams, counts, _ = _merge_ngram_counts(packets.gather(group)[0])
            return pa.table(
                list(_context_totals(ngrams, counts)), ["context", "seen", "successors"]
            )

        hot_contexts = (
            self._counted(blocks, order, probing=True)
            .groupBy("bucket")
            .applyInArrow(
                aggregate_contexts, "context long, seen long, successors long"
            )
            .groupBy("context")
            .agg(F.sum("seen").alias("seen"), F.sum("successors"))
            .filter(F.col("seen") >= self._lane_size)
            .toArrow()
            .sort_by("context")
        )
        contexts, freqs, num_successors = (
            column.to_numpy() for column in hot_contexts.columns
        )
        backoffs = (strength + discount * num_successors) / (freqs + strength)
        # Append sentinel entries as the defaults for all other contexts.
        arrays = {
            "contexts": np.append(contexts, LONG_MAX),
            "seen": np.append(freqs, 0),
            "backoffs": quantise(np.append(backoffs, 1.0)),
        }
        write_arrays(f"{self.folder}/hot-{order}.arrow", arrays)

    def _of_hot(self, order: int, contexts: np.ndarray, name: str) -> np.ndarray:
        hot_stats = load_arrays(f"{self.folder}/hot-{order}.arrow")
        idx = np.searchsorted(hot_stats["contexts"], contexts)
        return hot_stats[name][
            np.where(hot_stats["contexts"][idx] == contexts, idx, -1)
        ]

    def _write_shards(
        self,
        blocks: DataFrame,
        order: int,
        discount: float,
        strength: float,
        shuffle: packets.RequestReplyShuffle | None,
    ) -> DataFrame:
        """Write the shards for one order. With ``shuffle``, also return each block's lookups."""

        def write_shard(shard_id: int, ngrams: np.ndarray, counts: np.ndarray) -> None:
            trie = build_trie(ngrams)
            contexts, freqs, num_successors = _context_totals(ngrams, counts)
            backoffs = quantise(
                (strength + discount * num_successors) / (freqs + strength)
            )
            freqs = np.maximum(freqs, self._of_hot(order, contexts, "seen"))
            is_hot = freqs >= self._lane_size
            backoffs[is_hot] = self._of_hot(order, contexts[is_hot], "backoffs")
            discounted = quantise(
                (counts - discount) / np.repeat(freqs + strength, num_successors)
            )
            # Append sentinel entries for missing nodes (index -1).
            trie["shares"] = np.append(discounted, np.uint8(ABSENT))
            trie["backoffs"] = np.append(backoffs, np.uint8(ABSENT))
            write_arrays(self._file(shard_id), trie)

        def merge_and_write(group: pa.Table) -> pa.Table:
            ngrams, counts = _merge_ngram_counts(packets.gather(group)[0])[:2]
            write_shard(group["bucket"][0].as_py(), ngrams, counts)
            return pa.table({"ngrams": [len(counts)]})

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _iter_token_blocks(batches):
                rows, inverse = self._ngrams(block, order)
                # Reserve positions for lower orders, which each send at most one request per token.
                offset = ORDERS.index(order) * len(block.tokens)
                yield from shuffle.ask(
                    block_id, *rows, np.bincount(inverse), after=offset
                ).to_batches()

        def write_and_reply(group: pa.Table) -> pa.Table:
            shard_id, (columns, pack_replies) = group["bucket"][
                0
            ].as_py(), shuffle.open(group)
            ngrams, counts, inverse = _merge_ngram_counts(columns)
            # Free the unmerged rows before building the trie to reduce peak memory.
            del columns
            write_shard(shard_id, ngrams, counts)
            chunks = np.array_split(ngrams, 1 + len(counts) // LOOKUP_ROWS, axis=1)
            discounted, backoffs = np.hstack(
                [self._look_up(shard_id, chunk) for chunk in chunks]
            )
            return pack_replies(discounted[inverse], backoffs[inverse])

        shard_ids = self._shards_of(order)
        if shuffle:
            requests = blocks.mapInArrow(build_requests, PACKETS)
            return shuffle.replies_at_once(requests, shard_ids, 4, write_and_reply)
        count_packets = packets.add_empty_packets(
            self._counted(blocks, order), shard_ids, 4
        )
        return count_packets.groupBy("bucket").applyInArrow(
            merge_and_write, "ngrams long"
        )

    def _counted(
        self, blocks: DataFrame, order: int, probing: bool = False
    ) -> DataFrame:
        route = packets.ShuffleRoute(self.shards)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in _iter_token_blocks(batches):
                rows, inverse = self._ngrams(block, order, probing)
                yield from route.send(*rows, np.bincount(inverse)).to_batches()

        return route.deliver(blocks.mapInArrow(count_ngrams, PACKETS))

    def _ngrams(
        self, block: TokenBlock, order: int, probing: bool = False
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return sorted, distinct ``(shard, prev1, prev2, word)`` rows and each token's row index.

        Each text is left-padded with two end tokens. Hot contexts are salted by successor across
        several shards. A context's frequency is bounded by that of its rarer word, so ``probing``
        for hot contexts keeps only contexts of frequent words and salts them using that bound.
        """
        word = block.tokens.astype(np.int32)
        prev1, prev2 = np.roll(word, 1), np.zeros_like(word)
        hashes = _hash_ids(block.ids)
        freqs = block.counts[prev1]
        context = 3 * hashes[prev1]
        if order == 3:
            prev2 = np.roll(word, 2)
            prev2[counts_to_offsets(block.lengths)[:-1]] = word[-1]
            freqs = np.minimum(freqs, block.counts[prev2])
            context = context + hashes[prev2]
        hot_idx = np.flatnonzero(freqs >= self._lane_size)
        freqs = (
            freqs[hot_idx] if probing else self._of_hot(order, context[hot_idx], "seen")
        )
        context[hot_idx] += hashes[word[hot_idx]] % (1 + freqs // self._lane_size)
        shard = (self._shards_of(order).start + context % self.shards).astype(np.int32)
        columns = [
            column[hot_idx] if probing else column
            for column in (shard, prev1, prev2, word)
        ]
        (shard, *ngrams), inverse = distinct_rows(columns)
        return [shard, *(block.ids[column] for column in ngrams)], inverse

    @property
    def _lane_size(self) -> int:
        return 1 + self.tokens // (LANES_PER_SHARD * self.shards)

    def _shards_of(self, order: int) -> range:
        start = ORDERS.index(order) * self.shards
        return range(start, start + self.shards)

    def _file(self, shard_id: int) -> str:
        return f"{self.folder}/ngrams-{shard_id:05}.arrow"


def quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled_log_probs = np.clip(np.log10(probabilities) / LOWEST_LOG10, 0, 1)
    return np.rint((ABSENT - 1) * np.sqrt(scaled_log_probs)).astype(np.uint8)


def _wave_filters(key: str) -> list[Column]:
    wave = F.pmod(F.xxhash64(key), F.lit(SCORING_WAVES))
    return [wave == wave_id for wave_id in range(SCORING_WAVES)]


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, TokenBlock]]:
    for batch in batches:
        yield from zip(batch["bucket"].to_pylist(), map(TokenBlock.of, batch["packet"]))


def _merge_ngram_counts(
    partial_counts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their summed counts, and each input row's index into them."""
    *columns, counts = partial_counts
    ngrams, inverse = distinct_rows(columns)
    counts = np.bincount(inverse, counts).astype(np.int64)
    return ngrams, counts, inverse.astype(np.min_scalar_type(len(counts)))


def _context_totals(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the hash, frequency and distinct successor count of each context."""
    offsets = run_offsets(*ngrams[:2])
    freqs = np.add.reduceat(counts, offsets[:-1])
    return np.stack([_hash_contexts(ngrams[:, offsets[:-1]]), freqs, np.diff(offsets)])


def _hash_contexts(ngrams: np.ndarray) -> np.ndarray:
    return 3 * _hash_ids(ngrams[0]) + _hash_ids(ngrams[1])


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash IDs to 60 bits, leaving headroom to add hashes without overflow. ID 0 hashes to 0."""
    return (mix64(ids) >> np.uint64(4)).view(np.int64)
