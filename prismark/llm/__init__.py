"""Operations for preparing language-model training text, each on DataFrames of documents."""
