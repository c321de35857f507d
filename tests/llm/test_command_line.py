from scoreloom.llm.__main__ import main
from scoreloom.llm.corpus import read_corpus


def test_cli_writes_job_output_as_parquet(spark, sample_dir, tmp_path, capsys):
    main(["document_fingerprints", sample_dir, str(tmp_path)], spark)
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.columns == ["doc_id", "fingerprint"]
    assert output_df.count() == read_corpus(spark, sample_dir, "documents").count()
