"""Queries that tokenize the corpus. Tokenizer files are loaded from ``TOKENIZER_DIR``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, size

from epilake.llm.byte_bpe import ByteBpe
from epilake.llm.packing import Packer
from epilake.llm.pieces import PieceCodec, encode_documents
from epilake.llm.queries.inputs import documents
from epilake.runtime import new_work_folder


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and round-trip check result."""
    encoded = encode_documents(
        docs.select("doc_id", "text"), PieceCodec.load(), verify=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and verify the round trip."""
    return encode_and_verify(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed sequences of 2,048 token ids, and return the stored rows."""
    packer = Packer(ByteBpe.load())
    packed = packer.write(documents(spark, data_dir), new_work_folder(spark, "packed"))
    return packed.withColumn("n_tokens", element_at("cu_seqlens", -1))
