"""Models trained on the posts and the corpus."""
