import os

import numpy as np
import tiktoken
from odd_documents import documents, empty, texts

from lodestar.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark):
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.Vocabulary(file.read()).ranks
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(documents(spark), RANKS, to="size")
    rows = encoded.select("text", "size", byte_bpe.decoder(spark, RANKS)("size").alias("back")).collect()
    assert len(rows) == len(texts()) + 2
    for row in rows:
        assert np.frombuffer(row["size"], "<u4").tolist() == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_an_empty_table_stays_empty(spark):
    assert byte_bpe.encode_documents(empty(spark), RANKS).count() == 0
