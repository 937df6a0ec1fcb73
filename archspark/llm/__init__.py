"""Jobs that prepare text corpora for language-model training: near-copy detection,
fingerprints, source mixing, quality rules, token totals, line dedup, toxicity,
personal data, subword encoding and web archives.

Nothing else in the library imports this subpackage.
"""
