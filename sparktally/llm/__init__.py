"""Preparing text corpora for language-model training: filtering, de-duplication, personal
data, scoring, tokenizing, packing and chat formatting, each as a Spark job over tables."""
