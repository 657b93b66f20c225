"""Preparing training text for language models: cleaning, matching, labelling and encoding documents."""
