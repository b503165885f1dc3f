"""Operators that prepare text corpora for language-model training.

Each module holds one operator: ``sharding``, ``quality``, ``decontaminate``,
``pii``, ``secret_scan``, ``packing``, ``substrings``, ``url_filter``,
``simhash`` and ``licences``. ``queries`` applies them to the landed tables.
Nothing else in the library imports this package.
"""
