"""Table-level operators: DataFrame in, DataFrame out.

Dataset assembly and id blocking (``dataset``), call-log resolution (``calls``),
profiles (``profile``), web extraction (``web``), model calls (``inference``),
injection (``inject``), judging (``judge``) and error verification (``verify``).
"""
