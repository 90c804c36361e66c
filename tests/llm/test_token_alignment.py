import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from cinelake.llm.jobs import aligned_tokens_job
from cinelake.llm.token_alignment import group_texts

TEXTS = [
    None, "", " ", "a", "The quick  brown fox\n\n  jumps over 1234 dogs.", "  two   spaces and    more ", "naïve façade 東京タワー 🎬🎬", "\t\tx\n \n y\r\n",
    "<|endoftext|> <s> </s> <unk> <0x0A> [INST]", "made of ▁ pieces", "x" * 3000, "if (a==b) { return;\r\n}\r\n", "The quick brown fox", "The quick brown fox", " no break　wide", "é \x00 \x7f",
]


def in_python(texts):
    """The same columns from the tokenizers' own calls and loops over all tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}

    def spans(tokens, as_bytes):
        out, at = [], 0
        for token in tokens:
            out.append((at, at + len(as_bytes(token)), token))
            at = out[-1][1]
        return out

    a_bytes = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    b_bytes = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    docs, count = [], Counter()
    for text in texts:
        a = spans(first.encode(" " + text, add_special_tokens=False).ids if text else [], a_bytes)
        b = spans(second.encode(text) if text else [], b_bytes)
        if not text or not b"".join(a_bytes(t[2]) for t in a) == b"".join(b_bytes(t[2]) for t in b) == (" " + text).encode():
            docs.append(None)
            continue
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = ";".join(",".join(str(x[2]) for x in a if s < x[1] <= e) + "|" + ",".join(str(y[2]) for y in b if s < y[1] <= e) for s, e in zip([0, *ends], ends))
        docs.append((len(a), len(b), len(ends), links, hashlib.sha256(groups.encode()).hexdigest()))
        count.update(set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (*d[:3], len(d[3]), sum(count[k] == best[k[0]] for k in d[3]), sum(count[k] for k in d[3]), d[4]) for d in docs]


def test_same_as_token_by_token(spark, tmp_path):
    rows = [(i // 2, t, "x", 1) for i, t in enumerate(TEXTS)]  # repeated ids
    spark.createDataFrame(rows, "doc_id long, text string, links string, row int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in aligned_tokens_job(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted((i // 2, *r) for i, r in enumerate(in_python(TEXTS)))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert aligned_tokens_job(spark, str(tmp_path)).collect() == []


def test_groups_as_text():
    groups = [[{"a": [5, 17], "b": [8]}, {"a": [3], "b": [9, 2]}], [], [{"a": [1], "b": [1]}]]
    kind = pa.list_(pa.struct({"a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}))
    assert group_texts(pa.array(groups, kind)).to_pylist() == ["5,17|8;3|9,2", "", "1|1"]
    assert group_texts(pa.array(groups, kind)[1:]).to_pylist() == ["", "1|1"]
