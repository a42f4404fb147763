"""Operators that prepare a text corpus for training language models: sharding,
tokenisation, classifiers, near-duplicate removal, decontamination and licence scans."""
