"""trafficlens: tell human subscribers from machine-to-machine (M2M) ones by their data traffic.

The package is a set of DataFrame functions on Spark SQL and MLlib:

* ``sources``   read the stored tables, parse a ';'-delimited catalog delivery, and store results.
* ``functions`` column expressions: fixed-width text, IMEI prefixes, tokens, label resolution.
* ``operators`` DataFrame-to-DataFrame steps: feed shaping, longest-prefix matching, tokens,
                TF-IDF, Bernoulli naive Bayes, linear SVM, top-k reports, global numbering.
* ``plans``     the jobs a data team runs: set-up, training, scoring, evaluation, daily runs.
* ``streaming`` Structured Streaming variants of ingest, matching, activity and scoring.
"""

__version__ = "0.1.0"
