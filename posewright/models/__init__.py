"""Classifiers trained on Spark, each with preprocessing fitted on its own training set.

``svm`` aggregates gradients over a kernel feature map, and ``forest`` wraps MLlib, which aggregates histograms.
``grouped_forest`` trains forests for any number of groups in one job, which MLlib cannot do. All three produce an
``ensemble`` of small base estimators (``machines`` or ``trees``) that scores rows at any model or table size.
``training`` prepares the training sets and fits the models; ``fitted`` applies, saves and loads them, and
``importance`` computes feature importance.
"""
