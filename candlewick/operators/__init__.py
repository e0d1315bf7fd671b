"""DataFrame operators over bars, silver rows, landed responses and forecast requests."""
