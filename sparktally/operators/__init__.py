"""DataFrame operators: statistics, medians, histograms, filters, running sums, estimates,
k-means, HTML extraction and RDF triples."""
