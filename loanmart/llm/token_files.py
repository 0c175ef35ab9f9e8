"""Read and write a tokenized corpus as compressed binary files in document order, with a block index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart.llm.documents import DOC_KEY, pack_documents, text_or_empty
from loanmart.llm.tasks import (
    Batches,
    resolve_file_system,
    map_batches,
    map_rows,
    prepare_output_folder,
    split_batches,
    whole_file,
)
from loanmart.llm.token_blocks import (
    CorruptBlockError,
    Document,
    ids_checksum,
    pack_block,
    unpack_block,
)
from loanmart.llm.tokenization import TextEncoder, TokenizerConfig
from loanmart.llm.workspace import workspace
from loanmart.sources.folders import Folder

_BYTES_PER_BATCH = 12 << 20
_BLOCKS_PER_TASK = 2
_INDEX_SCHEMA = (
    "file STRING, offset BIGINT, length BIGINT, start BIGINT, n_tokens BIGINT"
)


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast, settings: TokenizerConfig) -> TextEncoder:
    """Return the encoder, cached so that each worker loads it only once per job."""
    return TextEncoder(definition.value, settings)


def _group_into_blocks(
    documents: Iterable[Document], block_tokens: int
) -> Iterator[tuple[list[Document], int]]:
    buffer, token_count = [], 0
    for document in documents:
        buffer.append(document)
        token_count += len(document[1])
        if token_count >= block_tokens:
            yield buffer, token_count
            buffer, token_count = [], 0
    if buffer:
        yield buffer, token_count


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig,
    block_tokens: int = 1 << 22,
) -> None:
    """Tokenize the documents and write their token ids to a new folder, globally sorted by ascending ``doc_id``.

    Each range partition becomes one ``part-*.tok`` file. The ``index`` table is written last and records
    each block's location in its file and its global token offset.

    Null or empty text produces only the end token, and long text is never truncated. A null ``doc_id``
    sorts last, ties are broken by a hash of the text, and duplicate rows are kept. Other columns are
    ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_config.path).read_text(encoding="utf-8")
    )
    folder = prepare_output_folder(spark, path)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _get_encoder(definition, tokenizer_config)
        file_name = f"part-{TaskContext.get().partitionId():08}.tok"
        chunks = split_batches(chain([first_batch], batches), "text", _BYTES_PER_BATCH)
        encoded = (
            zip(chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"]), strict=True)
            for chunk in chunks
        )
        entries, offset, start = [], 0, 0
        with whole_file(folder, file_name) as file:
            for documents, token_count in _group_into_blocks(
                chain.from_iterable(encoded), block_tokens
            ):
                length = file.write(pack_block(documents, encoder.vocabulary))
                entries.append(
                    {
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                        "start": start,
                        "n_tokens": token_count,
                    }
                )
                offset, start = offset + length, start + token_count
        yield pa.RecordBatch.from_pylist(entries)

    texts = pack_documents(docs).select(
        *DOC_KEY, "doc_id", text_or_empty().alias("text")
    )
    sorted_texts = (
        texts.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY).drop(*DOC_KEY)
    )
    with workspace(spark) as scratch:
        blocks = scratch.table(
            map_batches(sorted_texts, write_partition, _INDEX_SCHEMA)
        )
        # The unpartitioned window is cheap because its input has only one row per file.
        preceding_tokens = F.sum(F.sum("n_tokens")).over(
            Window.orderBy("file")
        ) - F.sum("n_tokens")
        blocks_with_offsets = blocks.join(
            blocks.groupBy("file").agg(preceding_tokens.alias("earlier")), "file"
        )
        blocks_with_offsets.withColumn("start", F.expr("start + earlier")).drop(
            "earlier"
        ).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids`` for each stored document.

    Blocks are distributed across tasks regardless of file. Every block is decoded, and a corrupt one fails the read.
    """
    folder = Folder(spark, path).uri

    def read_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        fs, base_path = resolve_file_system(folder)
        for file_name, offset, length, start, _ in entries:
            with fs.open_input_file(f"{base_path}/{file_name}") as file:
                try:
                    documents = unpack_block(file.read_at(length, offset))
                except CorruptBlockError as error:
                    raise CorruptBlockError(
                        f"{file_name} at byte {offset}: {error}"
                    ) from error
            for doc_id, ids in documents:
                yield doc_id, start, len(ids), ids_checksum(ids), *(
                    [ids] if with_ids else []
                )
                start += len(ids)

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    schema = (
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        + ", ids ARRAY<INT>" * with_ids
    )
    return map_rows(
        index.repartition(index.count() // _BLOCKS_PER_TASK + 1), read_partition, schema
    )
