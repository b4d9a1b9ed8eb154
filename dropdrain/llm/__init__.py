"""Training-data preparation: filtering, de-duplication, mixing and formatting of text corpora."""
