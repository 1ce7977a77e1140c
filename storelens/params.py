"""Parameter values of the shop's two reviews.

Reports take every date, path and product as an argument; these are the
values the first-eight-months review and the three-year review use.
Timestamps are zone-less and compared as instants ('2012-11-27' means
midnight at the start of that day).
"""

from __future__ import annotations

# Reports over the first eight months stop before this session time.
CUTOFF = "2012-11-27 00:00:00"

# Paid source and campaign of the traffic the first review follows.
SOURCE = "gsearch"
CAMPAIGN = "nonbrand"
CAMPAIGNS = ("nonbrand", "brand")
DEVICES = ("desktop", "mobile")
PAID_SOURCES = ("gsearch", "bsearch")

# Landing-page test: sessions that began before this time, control and treatment page.
LANDING_TEST_END = "2012-07-28 00:00:00"
LANDING_CONTROL = "/home"
LANDING_TREATMENT = "/lander-1"
LANDING_VARIANTS = (LANDING_CONTROL, LANDING_TREATMENT)

# Funnel steps of the landing-page test: report column and page path, in funnel order.
FUNNEL_STEPS = (
    ("homepage", "/home"),
    ("lander1_page", "/lander-1"),
    ("products_page", "/products"),
    ("mrfuzzy_page", "/the-original-mr-fuzzy"),
    ("cart_page", "/cart"),
    ("shipping_page", "/shipping"),
    ("billing_page", "/billing"),
    ("thankyou_page", "/thank-you-for-your-order"),
)

# Funnel segments: label and the step flag that selects it, first match wins.
FUNNEL_SEGMENTS = (("homepage", "homepage"), ("lander1_page", "lander1_page"))

# Funnel counts after the entry page: count column and step flag, in funnel order.
FUNNEL_COUNTS = (
    ("to_products", "products_page"),
    ("to_mrfuzzy", "mrfuzzy_page"),
    ("to_cart", "cart_page"),
    ("to_shipping", "shipping_page"),
    ("to_billing", "billing_page"),
    ("to_thankyou", "thankyou_page"),
)

# Click rates: rate column, named after the page being left, for each funnel count in order.
FUNNEL_RATES = (
    "lander_click_rt",
    "products_click_rt",
    "mrfuzzy_click_rt",
    "cart_click_rt",
    "shipping_click_rt",
    "billing_click_rt",
)

# Billing-page test: control and treatment page, the open test window and the closed recent window.
BILLING_CONTROL = "/billing"
BILLING_TREATMENT = "/billing-2"
BILLING_VARIANTS = (BILLING_CONTROL, BILLING_TREATMENT)
BILLING_TEST_START = "2012-09-10 00:00:00"
BILLING_TEST_END = "2012-11-10 00:00:00"
BILLING_RECENT_START = "2012-10-27 00:00:00"
BILLING_RECENT_END = "2012-11-27 00:00:00"

# Product ids and their report labels.
PRODUCT_LABELS = ((1, "mrfuzzy"), (2, "lovebear"), (3, "birthdaybear"), (4, "minibear"))

# Page whose views anchor the product-page click-through report.
PRODUCTS_PAGE = "/products"

# Cross-sell reports cover orders placed after this time (the fourth product became primary).
CROSS_SELL_SINCE = "2014-12-05 00:00:00"

# Page that confirms an order.
THANK_YOU_PAGE = "/thank-you-for-your-order"

# Page that shows what a visitor is about to buy.
CART_PAGE = "/cart"
