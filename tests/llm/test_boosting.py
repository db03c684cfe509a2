import numpy as np

from staylens.llm.boosting import BoostingConfig


def test_learned_feature_interaction_generalizes_to_holdout_set():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = BoostingConfig().fit(features[:3000], labels[:3000], [0, 0, 0])
    assert np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.98


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0] - features[:, 1] + 0.4 * np.sin(14 * features[:, :2]).sum(axis=1)
    )
    labels = (signal + rng.normal(0, 0.2, 3000) > features[:, 2] - 0.5).astype(int)

    def compute_deltas(feature_index, constraints):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 100)
        return np.diff(
            BoostingConfig()
            .fit(features, labels, constraints)
            .predict(grid)
            .reshape(100, 50)
        )

    assert compute_deltas(0, [0, 0, 0]).min() < -0.05
    assert (
        compute_deltas(0, [1, -1, 0]).min() >= 0
        and compute_deltas(0, [1, -1, 0]).max() > 0.05
    )
    assert compute_deltas(1, [1, -1, 0]).max() <= 0


def test_vectorized_predictions_match_recursive_tree_traversal():
    features = np.random.default_rng(2).random((300, 4))
    features[::7, 1] = np.nan
    labels = (np.nansum(features, axis=1) > 2).astype(int)
    model = BoostingConfig(trees=10).fit(features, labels, [0] * 4)

    def get_leaf_value(row, node):
        if model.left[node] == node:
            return model.value[node]
        goes_right = row[model.feature[node]] > model.threshold[node]
        return get_leaf_value(row, model.left[node] + int(goes_right))

    margins = [
        model.bias + sum(get_leaf_value(row, root) for root in model.roots)
        for row in features
    ]
    assert np.allclose(model.predict(features), 1 / (1 + np.exp(-np.array(margins))))


def test_fit_handles_empty_and_single_class_training_data():
    test_features = np.ones((1, 2))
    assert (
        BoostingConfig()
        .fit(np.empty((0, 2)), np.empty(0), [0, 1])
        .predict(test_features)
        == 0.5
    )
    assert (
        BoostingConfig()
        .fit(np.zeros((50, 2)), np.ones(50), [0, 1])
        .predict(test_features)
        > 0.95
    )
