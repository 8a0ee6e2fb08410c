"""The feed-forward network updates all its parameters at once, by the usual rule."""

import numpy as np

from meterflow.operators.forecasting import _MLP


def test_a_step_moves_every_parameter_against_its_slope():
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(50, 3)), rng.normal(size=50)
    net = _MLP([3, 5, 1], rng, l2=0.1, lr=0.01)
    assert all(np.shares_memory(p, net.params) for p in net.w + net.b)
    start = net.params.copy()

    def loss(params):
        net.params[:] = params
        return np.mean((net.predict(x) - y) ** 2) / 2 + 0.1 / 2 / len(x) * sum((w ** 2).sum() for w in net.w)

    slope = np.array([(loss(start + e) - loss(start - e)) / 2e-6 for e in np.eye(start.size) * 1e-6])
    net.params[:] = start
    net.step(x, y)
    # The first step of Adam is as long as the learning rate, whatever the slope.
    steep = np.abs(slope) > 1e-4
    assert steep.sum() > 15 and np.allclose((net.params - start)[steep], -0.01 * np.sign(slope)[steep], atol=1e-5)


def test_steps_update_the_moments_in_place():
    rng = np.random.default_rng(5)
    net = _MLP([3, 5, 1], rng)
    held = net.params, net.m, net.v
    for _ in range(3):
        net.step(rng.normal(size=(20, 3)), rng.normal(size=20))
    assert net.params is held[0] and net.m is held[1] and net.v is held[2] and held[1].any() and held[2].any()
