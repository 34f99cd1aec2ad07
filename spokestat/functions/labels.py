"""Label vocabularies of the reports, held as data.

The reports are written in Russian. Each list below is in its natural
calendar or ranking order; the position of a label in its list is the sort
key used for ties and for complete domains (for example, all seven weekdays).
Swapping these lists is all it takes to relabel the reports.
"""

# Weekday names, Monday first (weekday 0..6).
WEEKDAYS = ["Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота", "Воскресенье"]

# Month names, January first (month 1..12).
MONTHS = ["Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
          "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь"]

# Parts of the day with their first and last start hour; night wraps midnight.
DAY_PARTS = [
    ("Утро (5:00-11:59)", 5, 11),
    ("День (12:00-16:59)", 12, 16),
    ("Вечер (17:00-21:59)", 17, 21),
    ("Ночь (22:00-4:59)", 22, 4),
]

# Seasons with their months: winter, spring, summer, autumn.
SEASONS = [
    ("Зима", (12, 1, 2)),
    ("Весна", (3, 4, 5)),
    ("Лето", (6, 7, 8)),
    ("Осень", (9, 10, 11)),
]

# Age bands as (label, lowest age, highest age); the last band is open-ended.
AGE_BANDS = [
    ("До 18 лет", None, 17),
    ("18-24 года", 18, 24),
    ("25-34 года", 25, 34),
    ("35-44 года", 35, 44),
    ("45-54 года", 45, 54),
    ("55-64 года", 55, 64),
    ("65+ лет", 65, None),
]

# Rider type and gender translations, with the label for anything else.
USERTYPES = {"Subscriber": "Подписчик", "Customer": "Клиент"}
USERTYPE_OTHER = "Неизвестно"
GENDERS = {"Male": "Мужской", "Female": "Женский"}
GENDER_OTHER = "Не указан"

# Load tiers of the fleet, busiest first, and the label of an unclassified bike.
PREMIUM = "Премиум (высокая нагрузка)"
STANDARD = "Стандарт (средняя нагрузка)"
ECONOMY = "Эконом (низкая нагрузка)"
LOW_USE = "Низкоиспользуемый"
CATEGORIES = [PREMIUM, STANDARD, ECONOMY, LOW_USE]
UNKNOWN_CLASS = "Неизвестно"

# Usage flavors in the order they are tested.
LONG_TRIPS = "Длинные поездки"
INTER_STATION = "Межстанционный"
SUBSCRIPTION = "Подписочный"
MIXED = "Разнообразный"
FLAVORS = [LONG_TRIPS, INTER_STATION, SUBSCRIPTION, MIXED]

# Label of a ride that started or ended away from any docking station.
OFF_STATION = "Вне станции"

# Steps of the average-bike value waterfall, with the sign of each amount.
WATERFALL_STEPS = [
    ("Начальная стоимость", "bike_price", -1),
    ("Доход от поездок", "trip_revenue", 1),
    ("Доход от подписок", "subscription_revenue", 1),
    ("Амортизация", "depreciation_cost", -1),
    ("Обслуживание", "maintenance_cost", -1),
    ("Страховка", "insurance_cost", -1),
    ("Хранение", "storage_cost", -1),
    ("Маркетинг", "marketing_cost", -1),
    ("Итоговая прибыль", "profit", 1),
]
