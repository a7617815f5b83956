"""Jobs that turn a text corpus into training data: tokens, near copies, repeats, languages, filters."""
