"""DataFrame operators: cleaning, labelled corpus, features, classifiers, posts,
result-store checks, reports and keyed merges."""
