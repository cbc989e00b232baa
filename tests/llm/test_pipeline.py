from tokenizers import Tokenizer

import corpus_pipeline
from floorpulse.llm.queries import WORD_BPE_FILE, tokenizer_path
from floorpulse.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grumblewort" is a made-up placeholder for a toxic word. The email address is also synthetic.
    texts = {
        doc_id: generate_text(60, doc_id) + " grumblewort" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts]
    long_text = generate_text(20_000, 999)
    question = "which of these ten or more words is the right answer"
    texts |= {
        300: long_text + " grumblewort",
        301: long_text,
        302: long_text + " more",
        303: None,
        304: "",
    }
    texts |= {
        305: f"{generate_text(60, 305)} {question}",
        306: f"{generate_text(60, 306)} ba@da.example",
        None: generate_text(60, 307),
    }
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[1]], labels=labels, benchmark=[(1, question)]
    )

    documents_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "score", "token_ids"
    )
    columns, removed_ids = documents_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        output_rows = documents_df.collect()
        assert documents_df.columns == columns
        removed_ids.append(texts.keys() - {row.doc_id for row in output_rows})
        texts = {row.doc_id: row.text for row in output_rows}
    assert removed_ids == [{*range(0, 200, 4), 300}, {302, 304}, {305}, set()] and len(
        output_rows
    ) == len(texts)
    assert texts[306].endswith(" [EMAIL]") and all(
        row.n_chars == len(row.text) for row in output_rows if row.text
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE_FILE))
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids"), expected
    )


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
