"""quarry: passage retrieval and grounded answering as Spark jobs.

Crawled pages become documents, bodies are split into sentence-aligned
passages under a word limit, titles and passages are embedded, whole tables
of questions are matched against the passage vectors, and the hits become
contexts, prompts and answers.  Every step is a DataFrame transformation; see
README.md for the map of modules.
"""

__all__ = ["settings"]
