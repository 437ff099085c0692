"""DataFrame -> DataFrame operators.

* ``events``   site filter, lenient event time, page classification, code decodings
* ``journeys`` event-seconds table, per visitor-day activity, label and journey arrays
* ``funnel``   purchase-funnel counts per purchased item and per visitor-day
* ``reports``  frequencies, histograms, label profiles, conversion, top items, sketches
* ``sampling`` keyed sampling with replacement and class rebalancing
* ``metrics``  confusion counts, recall and precision
* ``models``   MLlib purchase classifiers and their feature and label indexers
"""
