"""DataFrame operators of the lake: bronze decoding, silver modelling, gold marts,
dashboard datasets, behaviour metrics and feed validation."""
