"""Preparation of text corpora for language-model training.

Near- and exact-duplicate removal, language identification, personal-data
detection, benchmark decontamination, quality and toxicity scoring, page
extraction and source mixing.  Every operator takes and returns DataFrames and
is usable on its own; each module's last function applies it to the tables of
a folder with production parameters.
"""
