"""A bag-of-words default-risk model trained on customers' transaction descriptions."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.text import WORD_PATTERN
from tallyrisk.models.fitting import NotConvergedError
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, LABEL

MAX_ITERATIONS = 1000

# Hash words before collecting them, to bound the size of each customer's set regardless of text volume.
_TEXT_PREPARATION_SQL = """
    SELECT customer_id, collect_set(pmod(xxhash64(word), {slots})) FILTER (WHERE word IS NOT NULL) AS words
    FROM __THIS__ LATERAL VIEW OUTER explode(regexp_extract_all(lower(description), '{word}', 0)) AS word
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
"""


def fit_description_model(
    ledger: DataFrame,
    labels: DataFrame,
    num_features: int = 2**18,
    penalty: float = 40.0,
) -> PipelineModel:
    """Fit a classifier on the descriptions of the customers in ``labels``, which must contain both classes.

    Words are hashed into ``num_features`` binary features for a logistic regression with elastic-net
    regularization. The returned pipeline includes text preprocessing: it takes ledger rows and returns one
    scored row per customer.
    """
    num_customers, default_rate = labels.agg(F.count("*"), F.avg(LABEL)).first()
    if not num_customers or default_rate in (0, 1):
        raise ValueError("The training rows must hold both labels.")
    preprocessor = SQLTransformer(
        statement=_TEXT_PREPARATION_SQL.format(
            slots=4 * num_features, word=WORD_PATTERN
        )
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    training_data = checkpoint(preprocessor.transform(ledger).join(labels, CUSTOMER_ID))
    lr_model = LogisticRegression(
        labelCol=LABEL,
        regParam=penalty / num_customers,
        elasticNetParam=0.25,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(hashing_tf.transform(training_data))
    if lr_model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"The fit did not converge in {MAX_ITERATIONS} iterations."
        )
    return PipelineModel([preprocessor, hashing_tf, lr_model])
