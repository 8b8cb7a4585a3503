"""A complete retail data warehouse built with the library, including sources, models and tests."""
