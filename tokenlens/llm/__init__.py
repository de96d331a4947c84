"""Jobs that prepare text corpora for language-model training: scoring, deduplication,
decontamination, extraction, licence scans and mixing, each as a Spark job over Parquet tables."""
