"""Column functions: text cleaning, the model tokenizer and keyword tokens."""
