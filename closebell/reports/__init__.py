"""The five daily reports, and their variants over all companies and all history."""
