"""Global quantile regression model across many series, using covariates that are known in advance.

Demand is multiplicative, and quantiles are equivariant under increasing transformations. Each quantile of
``log(1 + target)`` is therefore modelled as the series' recent level plus a linear combination of terms.

``design`` derives the terms from the column roles, and ``features`` computes them. ``solver`` fits one
coefficient per term and quantile, shared by all series. ``effects`` adds a regularized effect for every store,
SKU and other attribute value. ``training`` combines the two, and ``prediction`` applies and explains a fitted
model using column expressions.
"""
