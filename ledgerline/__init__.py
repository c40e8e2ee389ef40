"""ledgerline: position keeping over trade topics, expressed as Spark jobs.

The service keeps a running position per traded instrument.  Purchases and
sales arrive as JSON records on two topics, position requests on a third.
Every trade is published as a quantity change (the delta topic), every change
of a balance is published (the wallet topic) and every request is answered with
the balance at that moment (the portfolio topic).

Subpackages:

* ``functions``  column expressions: payload decoding and JSON encoding.
* ``sources``    topic exports and streams in the broker's record envelope.
* ``operators``  DataFrame -> DataFrame steps: trades, balances, stored state.
* ``plans``      whole jobs over a folder of tables, one per published query.
* ``streaming``  the same service as checkpointed Structured Streaming jobs.

``python -m ledgerline SOURCE`` runs the service continuously.
"""

__version__ = "0.1.0"
